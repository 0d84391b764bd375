-- uses: match_reports
WITH merged AS (
    -- arg_min passes over null values.
    SELECT match_id, arg_min(COLUMNS(* EXCLUDE (match_id, ingestion_timestamp, step, place)), place), max(step) AS step
    FROM match_reports GROUP BY match_id
)
SELECT * EXCLUDE (step) REPLACE (CASE step WHEN 2 THEN 'FINISHED' WHEN 1 THEN 'LIVE' ELSE status END AS status)
FROM merged
