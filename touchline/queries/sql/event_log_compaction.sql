-- uses: surviving_events
SELECT event_id, kept.payload_json, kept.ingestion_timestamp, kept.batch_id,
       min(log.ingestion_timestamp) AS first_ingested, count(*) AS copies, count(DISTINCT log.payload_json) AS versions
FROM surviving_events AS kept JOIN event_log AS log USING (event_id)
GROUP BY ALL
