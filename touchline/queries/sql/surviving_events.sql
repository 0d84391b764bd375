-- The current log row of each event id.
-- uses: log_entries
SELECT * EXCLUDE (payload, priority) FROM log_entries
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY payload IS NULL, ingestion_timestamp DESC, payload_json, batch_id DESC, source_name, event_type,
             entity_type, entity_id, match_id, team_id, player_id, source_timestamp, schema_version, is_valid,
             error_reason
)
