-- uses: fact_match
SELECT tournament_id, competition_year, status, count(match_id) AS match_count
FROM fact_match
WHERE tournament_id IS NOT NULL AND competition_year IS NOT NULL
GROUP BY ALL
