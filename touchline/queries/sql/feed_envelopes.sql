-- The envelope of every live-feed record that has an id and a type, without the payload and the batch stamps.
-- uses: white_space
WITH records AS (
    SELECT *, 'TEAM_REGISTERED' AS event_type, 'TEAM' AS entity_type, team_id AS entity_id FROM feed_teams
    UNION ALL BY NAME
    SELECT *, 'MATCH_SCHEDULED' AS event_type, 'MATCH' AS entity_type, match_id AS entity_id FROM feed_fixtures
    UNION ALL BY NAME
    SELECT *, 'MATCH_EVENT' AS entity_type, source_event_id AS entity_id FROM feed_match_events
)
SELECT record_no, 'sample:' || event_type || ':' || entity_id AS event_id, event_type, entity_type, entity_id,
       nullif(regexp_replace(
           trim(COLUMNS(['match_id', 'team_id', 'player_id', 'source_timestamp']), spaces), '(?i)^nan$', ''
       ), '')
FROM records, white_space AS padding(spaces)
WHERE event_type <> '' AND entity_id <> ''
