-- uses: fact_match, dim_team
WITH supplied AS (FROM fact_match WHERE source_name IN ('api_football', 'football_data'))
SELECT 'api_matches_have_source_name' AS check_name, match_id AS entity_id, source_name FROM fact_match
WHERE starts_with(match_id, 'API_FOOTBALL_MATCH_') AND source_name <> 'api_football'
   OR starts_with(match_id, 'FOOTBALL_DATA_MATCH_') AND source_name <> 'football_data'
UNION ALL
SELECT 'api_matches_have_source_entity_id', match_id, source_name FROM supplied
WHERE regexp_full_match(coalesce(source_entity_id, ''), '[\s\v\x85\p{Z}]*')
UNION ALL
SELECT 'api_matches_have_canonical_status', match_id, source_name FROM supplied
WHERE status NOT IN ('SCHEDULED', 'LIVE', 'FINISHED', 'POSTPONED', 'CANCELLED', 'UNKNOWN')
UNION ALL
SELECT 'api_finished_matches_have_non_negative_scores', match_id, source_name FROM supplied
WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL AND (home_score < 0 OR away_score < 0)
UNION ALL
SELECT 'api_match_ids_are_source_prefixed', match_id, source_name FROM supplied
WHERE NOT starts_with(coalesce(match_id, ''), upper(source_name) || '_MATCH_')
UNION ALL
SELECT 'api_team_ids_are_source_prefixed', team_id, source_name FROM dim_team
WHERE source_name IN ('api_football', 'football_data')
  AND NOT starts_with(coalesce(team_id, ''), upper(source_name) || '_TEAM_')
