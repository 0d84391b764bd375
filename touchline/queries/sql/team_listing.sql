-- uses: team_leaderboard, dim_team
SELECT entry.* EXCLUDE (leaderboard_place), confederation, country_code, source_name, leaderboard_place
FROM team_leaderboard AS entry
LEFT JOIN dim_team ON dim_team.team_id = entry.team_id AND dim_team.team_name IS NOT DISTINCT FROM entry.team_name
