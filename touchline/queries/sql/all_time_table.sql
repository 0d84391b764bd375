-- uses: result_sides
WITH sides AS (
    SELECT *, coalesce(nullif(
        (SELECT arg_max_null(confederation_code, key_id) FROM archive_teams WHERE team_id = result_sides.team_id), ''
    ), 'UNKNOWN') AS confederation
    FROM result_sides
), levels AS (
    SELECT 'team' AS level, * FROM sides
    UNION ALL SELECT 'confederation', * REPLACE (NULL AS team_id) FROM sides
    UNION ALL SELECT 'all', * REPLACE (NULL AS team_id, NULL AS confederation) FROM sides
)
SELECT level, confederation, team_id, count(*) AS matches_played,
       count(*) FILTER (earned = 3) AS wins, count(*) FILTER (earned = 1) AS draws,
       count(*) FILTER (earned = 0) AS losses, sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       sum(scored - conceded)::BIGINT AS goal_difference, sum(earned)::BIGINT AS points
FROM levels
GROUP BY ALL
