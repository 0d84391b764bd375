-- uses: mart_match_center
SELECT DISTINCT tournament_id, competition_year, column_name, option_value
FROM mart_match_center
UNPIVOT (option_value FOR column_name IN (group_id, status, source_name, home_team_id, away_team_id))
WHERE tournament_id IS NOT NULL AND competition_year IS NOT NULL
