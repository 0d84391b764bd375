-- uses: mart_team_performance
SELECT *, row_number() OVER (
    PARTITION BY tournament_id, competition_year
    ORDER BY points DESC, goal_difference DESC, team_name NULLS LAST, team_id
) AS leaderboard_place
FROM mart_team_performance
