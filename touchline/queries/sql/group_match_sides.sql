-- Every group match, once from each side.
-- uses: group_stage_matches
SELECT *, home_team_id AS team_id, away_team_id AS opponent_id, home_score AS scored, away_score AS conceded
FROM group_stage_matches
UNION ALL
SELECT *, away_team_id, home_team_id, away_score, home_score FROM group_stage_matches
