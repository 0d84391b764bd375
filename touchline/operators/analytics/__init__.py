"""Analytics built on the feeds and the data model: live matches, records, team identity and brackets."""
