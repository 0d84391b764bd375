-- uses: fact_match, match_reports
SELECT *, (
    SELECT max(CASE WHEN ingestion_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
                    WHEN ingestion_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2 ELSE 3 END)
    FROM match_reports WHERE match_reports.match_id IS NOT DISTINCT FROM fact_match.match_id
) AS last_increment
FROM fact_match
