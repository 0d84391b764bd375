-- The latest version of each fixture.
SELECT * FROM feed_fixtures WHERE match_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY match_id ORDER BY record_no DESC)
