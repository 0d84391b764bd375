-- Each live match-event record once, with tidied ids and its event time.
-- uses: white_space
SELECT DISTINCT
       feed_match_events.* EXCLUDE (match_id, team_id, player_id, related_player_id),
       nullif(regexp_replace(
           trim(COLUMNS(['match_id', 'team_id', 'player_id', 'related_player_id']), spaces), '(?i)^nan$', ''
       ), ''),
       try_cast(regexp_extract(
           source_timestamp, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)$'
       ) AS TIMESTAMPTZ) AS event_time
FROM feed_match_events, white_space AS padding(spaces)
