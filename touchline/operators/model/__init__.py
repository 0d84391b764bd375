"""The data model built from the event log: teams, players, matches, standings and marts."""
