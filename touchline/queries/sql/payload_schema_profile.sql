-- uses: log_entries
WITH members AS (
    SELECT source_name, event_type, ingestion_timestamp,
           unnest(json_keys(payload)) AS payload_key, unnest(json_type(payload, '$.*')) AS kind
    FROM log_entries
)
SELECT source_name, event_type, payload_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS row_count, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM members
GROUP BY ALL
