-- uses: fact_match, group_stage_matches, group_standings
SELECT 'match_has_two_different_teams' AS check_name, match_id FROM fact_match WHERE home_team_id = away_team_id
UNION ALL BY NAME
SELECT 'scores_non_negative' AS check_name, match_id FROM fact_match
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND (home_score < 0 OR away_score < 0)
UNION ALL BY NAME
SELECT 'finished_group_match_contributes_two_team_rows' AS check_name, match_id FROM group_stage_matches AS game
WHERE played AND 2 <> (
    SELECT count(*) FROM group_standings
    WHERE tournament_id = game.tournament_id AND competition_year = game.competition_year
      AND group_id = game.group_id AND team_id IN (home_team_id, away_team_id)
)
UNION ALL BY NAME
SELECT 'points_formula_correct' AS check_name, tournament_id, competition_year, group_id, team_id
FROM group_standings WHERE points <> 3 * wins + draws
UNION ALL BY NAME
SELECT 'goal_difference_correct' AS check_name, tournament_id, competition_year, group_id, team_id
FROM group_standings WHERE goal_difference <> goals_for - goals_against
UNION ALL BY NAME
SELECT 'group_not_mixed_across_tournament_years' AS check_name, tournament_id, group_id
FROM group_standings GROUP BY ALL HAVING count(DISTINCT competition_year) > 1
