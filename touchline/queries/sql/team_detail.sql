-- uses: dim_team, fact_match, mart_team_performance
SELECT dim_team.*,
       (SELECT count(match_id) FROM fact_match WHERE dim_team.team_id IN (home_team_id, away_team_id)) AS match_count,
       (SELECT coalesce(list(record ORDER BY competition_year DESC, points DESC, goal_difference DESC, tournament_id), [])
        FROM (SELECT * EXCLUDE (team_id, team_name) FROM mart_team_performance AS own
              WHERE own.team_id = dim_team.team_id) AS record) AS performances
FROM dim_team
