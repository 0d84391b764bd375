-- uses: log_entries, in_match_entries
WITH candidates AS (
    SELECT *, false AS sighted, false AS related, payload ->> 'player_id' AS id, payload ->> 'player_name' AS name
    FROM log_entries WHERE event_type = 'PLAYER_REGISTERED' AND payload IS NOT NULL
    UNION ALL
    SELECT *, true, false, payload ->> 'player_id' AS id, payload ->> 'player_name'
    FROM in_match_entries WHERE id <> ''
    UNION ALL
    SELECT *, true, true, payload ->> 'related_player_id' AS id,
           coalesce(nullif(payload ->> 'related_player_name', ''), id)
    FROM in_match_entries WHERE id <> ''
)
SELECT id AS player_id,
       name AS player_name,
       payload ->> 'team_id' AS team_id,
       if(sighted, NULL, payload ->> 'position') AS position,
       if(sighted, NULL, try_cast(regexp_extract(payload -> 'shirt_number', '^-?\d+$') AS INT)) AS shirt_number,
       if(sighted, NULL, payload ->> 'birth_date') AS birth_date,
       if(sighted, NULL, payload ->> 'club') AS club,
       source_name,
       payload ->> 'source_entity_id' AS source_entity_id
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY priority, sighted, source_name, event_type, entity_id, ingestion_timestamp DESC, payload_json, related
)
