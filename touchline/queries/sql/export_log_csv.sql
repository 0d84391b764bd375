SELECT nullif(COLUMNS(* EXCLUDE (ingestion_timestamp, batch_id, schema_version, is_valid, error_reason)), ''),
       ingestion_timestamp,
       nullif(COLUMNS(['batch_id', 'schema_version']), ''),
       is_valid,
       nullif(error_reason, '') AS error_reason
FROM event_log
