-- uses: fact_match
SELECT DISTINCT tournament_id, competition_year FROM fact_match
WHERE tournament_id IS NOT NULL AND competition_year IS NOT NULL
