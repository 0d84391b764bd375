-- uses: result_sides
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings,
       count(*) FILTER (earned = 3) AS a_wins, count(*) FILTER (earned = 1) AS draws,
       count(*) FILTER (earned = 0) AS b_wins, sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals,
       min(match_date) AS first_date, max(match_date) AS last_date,
       last(match_id ORDER BY match_date, match_id) AS last_match_id
FROM result_sides WHERE team_id < opponent_id
GROUP BY ALL
