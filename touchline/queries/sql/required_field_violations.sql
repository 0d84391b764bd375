WITH fields AS (
    SELECT 'feed_teams' AS table_name, record_no, field_name, content FROM feed_teams
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (team_id, team_name, country_code, confederation))
    UNION ALL
    SELECT 'feed_fixtures', record_no, field_name, content FROM feed_fixtures
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (match_id, home_team_id, away_team_id))
    UNION ALL
    SELECT 'feed_match_events', record_no, field_name, content FROM feed_match_events
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (source_event_id, match_id, event_type))
)
SELECT table_name, record_no, field_name FROM fields WHERE coalesce(content, '') = ''
