-- uses: schedule_match_events, api_football_matches, football_data_matches, white_space
WITH events AS (
    SELECT source_name, event_type, entity_id, ingestion_timestamp, payload_json FROM event_log
    UNION ALL
    SELECT source_name, event_type, entity_id, ingestion_timestamp, payload_json FROM knockout_log
    UNION ALL
    SELECT 'openfootball', 'MATCH_SCHEDULED', match_id, fetched_at, to_json(listed)::VARCHAR
    FROM schedule_match_events AS listed JOIN landed_documents USING (doc_id)
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY dataset)
), reports AS (
    SELECT try_cast(payload_json AS JSON) AS payload,
           list_position(['MATCH_SCHEDULED', 'MATCH_STARTED', 'MATCH_FINISHED'], event_type) - 1 AS step,
           coalesce(list_position(['sample', 'api_football', 'football_data', 'openfootball', 'archive'], source_name), 6)
               AS priority,
           row_number() OVER (ORDER BY priority, step DESC, source_name, entity_id, ingestion_timestamp DESC, payload_json)
               AS place
    FROM events WHERE step IS NOT NULL AND json_type(payload) = 'OBJECT'
), fields AS (
    SELECT payload ->> 'match_id' AS match_id, step, place,
           payload ->> 'tournament_id' AS tournament_id, payload ->> 'group_id' AS group_id,
           payload ->> 'home_team_id' AS home_team_id, payload ->> 'away_team_id' AS away_team_id,
           payload ->> 'winner_team_id' AS winner_team_id,
           coalesce(nullif(payload ->> 'status', ''), 'SCHEDULED') AS status,
           try_cast(regexp_extract(payload -> 'match_no', '^-?\d+$') AS INT) AS match_no,
           try_cast(regexp_extract(payload -> 'home_score', '^-?\d+$') AS INT) AS home_score,
           try_cast(regexp_extract(payload -> 'away_score', '^-?\d+$') AS INT) AS away_score,
           try_cast(regexp_extract(payload -> 'home_penalties', '^-?\d+$') AS INT) AS home_penalties,
           try_cast(regexp_extract(payload -> 'away_penalties', '^-?\d+$') AS INT) AS away_penalties
    FROM reports
), merged AS (
    SELECT match_id, arg_min(COLUMNS(* EXCLUDE (match_id, step, place)), place), max(step) AS step
    FROM fields GROUP BY match_id
), all_origins AS (
    SELECT 'log' AS origin, * REPLACE (
               CASE step WHEN 2 THEN 'FINISHED' WHEN 1 THEN 'LIVE' ELSE status END AS status,
               coalesce(match_no, try_cast(regexp_extract(match_id, '^OF(-.*)?-(\d{1,9})$', 2, 's') AS INT)) AS match_no)
    FROM merged WHERE match_id IS NOT NULL AND tournament_id IS NOT NULL
    UNION ALL BY NAME
    SELECT records.source_name AS origin, records.* REPLACE ('OPENFOOTBALL-' || dataset AS tournament_id)
    FROM (FROM api_football_matches UNION ALL FROM football_data_matches) AS records JOIN landed_documents USING (doc_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, doc_id DESC, item_no DESC)
)
SELECT tournament_id, origin, match_id, match_no,
       CASE WHEN lower(trim(group_id, (FROM white_space))) NOT IN ('', 'none', 'nan', 'null', 'n/a', 'not applicable')
            THEN regexp_replace(upper(trim(group_id, (FROM white_space))), '^GROUP[ _]', '') END AS group_label,
       home_team_id, away_team_id,
       CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
                 AND upper(trim(status, (FROM white_space))) IN ('FINISHED', 'FT', 'AET', 'PEN', 'COMPLETED') THEN 'played'
            WHEN upper(trim(status, (FROM white_space))) = 'CANCELLED' THEN 'cancelled'
            ELSE 'pending' END AS state,
       home_score, away_score, home_penalties, away_penalties, winner_team_id
FROM all_origins
