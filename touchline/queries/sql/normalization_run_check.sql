SELECT batch_id,
       count(DISTINCT source_name) FILTER (required) AS steps_recorded,
       count(*) FILTER (required AND status = 'failed') AS failed_attempts,
       steps_recorded = 2 AND failed_attempts = 0 AS passed
FROM (
    SELECT *, source_name IN ('api_football_normalization', 'football_data_normalization') AS required
    FROM ingestion_runs
)
GROUP BY batch_id
