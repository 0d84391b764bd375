-- Readable schedule, start and finish events, numbered from the most to the least trusted.
-- uses: log_entries
SELECT payload ->> 'match_id' AS match_id,
       payload ->> 'tournament_id' AS tournament_id,
       payload ->> 'competition_name' AS competition_name,
       try_cast(regexp_extract(payload -> 'competition_year', '^-?\d+$') AS INT) AS competition_year,
       payload ->> 'home_team_id' AS home_team_id,
       payload ->> 'away_team_id' AS away_team_id,
       payload ->> 'home_team_name' AS home_team_name,
       payload ->> 'away_team_name' AS away_team_name,
       payload ->> 'stadium' AS stadium,
       payload ->> 'host_city' AS host_city,
       payload ->> 'stage' AS stage,
       payload ->> 'group_id' AS group_id,
       payload ->> 'match_date' AS match_date,
       coalesce(nullif(payload ->> 'status', ''), 'SCHEDULED') AS status,
       try_cast(regexp_extract(payload -> 'home_score', '^-?\d+$') AS INT) AS home_score,
       try_cast(regexp_extract(payload -> 'away_score', '^-?\d+$') AS INT) AS away_score,
       payload ->> 'winner_team_id' AS winner_team_id,
       source_name,
       payload ->> 'source_entity_id' AS source_entity_id,
       ingestion_timestamp,
       list_position(['MATCH_SCHEDULED', 'MATCH_STARTED', 'MATCH_FINISHED'], event_type) - 1 AS step,
       row_number() OVER (ORDER BY priority, step DESC, source_name, entity_id, ingestion_timestamp DESC, payload_json)
           AS place
FROM log_entries
WHERE step IS NOT NULL AND payload IS NOT NULL
