-- Every archived result, once from each side.
-- uses: archive_results
SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned
FROM (
    SELECT match_id, match_date, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM archive_results
    UNION ALL
    SELECT match_id, match_date, away_team_id, home_team_id, away_score, home_score FROM archive_results
)
