SELECT *, min(record_no) OVER (PARTITION BY table_name, key_value) AS first_record_no
FROM (
    SELECT 'feed_teams' AS table_name, team_id AS key_value, record_no FROM feed_teams
    UNION ALL SELECT 'feed_fixtures', match_id, record_no FROM feed_fixtures
    UNION ALL SELECT 'feed_match_events', source_event_id, record_no FROM feed_match_events
)
QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY record_no) > 1
