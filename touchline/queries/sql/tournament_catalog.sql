-- uses: fact_match
SELECT tournament_id, competition_name, competition_year, source_name,
       count(match_id) AS match_count,
       count(*) FILTER (upper(status) IN ('FINISHED', 'FT', 'AET', 'PEN', 'COMPLETED')) AS finished_match_count,
       min(match_date) AS first_match_date,
       max(match_date) AS last_match_date,
       (
           SELECT count(DISTINCT group_id) FROM fact_match AS other
           WHERE other.tournament_id IS NOT DISTINCT FROM game.tournament_id
             AND other.competition_year IS NOT DISTINCT FROM game.competition_year
       ) AS groups_present
FROM fact_match AS game
GROUP BY tournament_id, competition_name, competition_year, source_name
