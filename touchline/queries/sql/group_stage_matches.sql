-- uses: fact_match, white_space
SELECT *,
       home_score IS NOT NULL AND away_score IS NOT NULL
           AND upper(trim(status, (FROM white_space))) IN ('FINISHED', 'FT', 'AET', 'PEN', 'COMPLETED') AS played
FROM fact_match
WHERE tournament_id IS NOT NULL AND competition_year IS NOT NULL
  AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  AND lower(trim(group_id, (FROM white_space))) NOT IN ('', 'none', 'nan', 'null', 'n/a', 'not applicable')
