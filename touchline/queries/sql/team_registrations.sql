-- Readable team registrations, numbered from the most to the least trusted.
-- uses: log_entries
SELECT payload ->> 'team_id' AS team_id,
       payload ->> 'team_name' AS team_name,
       payload ->> 'country_code' AS country_code,
       payload ->> 'confederation' AS confederation,
       payload ->> 'group_id' AS group_id,
       coalesce((payload -> 'is_host')::VARCHAR = 'true', false) AS is_host,
       source_name,
       payload ->> 'source_entity_id' AS source_entity_id,
       ingestion_timestamp,
       row_number() OVER (ORDER BY priority, source_name, entity_id, ingestion_timestamp DESC, payload_json) AS place
FROM log_entries
WHERE event_type = 'TEAM_REGISTERED' AND payload IS NOT NULL
