-- uses: result_sides
WITH form AS (
    SELECT team_id, match_id, count(*) OVER earlier AS earlier_matches,
           coalesce(sum(earned) OVER recent, 0)::BIGINT AS points_last_5,
           coalesce(sum(scored - conceded) OVER recent, 0)::BIGINT AS goal_difference_last_5,
           (match_date - max(match_date) OVER earlier)::INT AS rest_days,
           count(*) FILTER (earned = 0) OVER earlier AS earlier_losses
    FROM result_sides
    WINDOW earlier AS (
               PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ),
           recent AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (earlier_losses),
       earlier_matches - min(earlier_matches) OVER (PARTITION BY team_id, earlier_losses) AS unbeaten_run
FROM form
