-- Every quality check with its number of violations, without the free text.
-- uses: event_log_violations, match_standings_violations, provider_violations, normalization_run_check
WITH found AS (
    SELECT check_name FROM event_log_violations
    UNION ALL SELECT check_name FROM match_standings_violations
    UNION ALL SELECT check_name FROM provider_violations
    UNION ALL SELECT 'api_normalization_did_not_fail_pipeline'
    WHERE (SELECT arg_max(passed, batch_id) FROM normalization_run_check) IS NOT TRUE
)
SELECT name AS check_name, count(found.check_name) = 0 AS passed, count(found.check_name) AS violations
FROM unnest([
    'required_columns_event_log', 'required_columns_dim_team', 'required_columns_fact_match',
    'required_columns_fact_match_event', 'required_columns_source_contribution_report',
    'required_columns_state_group_standings', 'event_id_unique', 'event_type_valid',
    'match_id_present_for_match_events', 'team_id_exists_when_needed', 'match_has_two_different_teams',
    'scores_non_negative', 'points_formula_correct', 'goal_difference_correct',
    'finished_group_match_contributes_two_team_rows', 'group_not_mixed_across_tournament_years',
    'api_matches_have_source_name', 'api_matches_have_source_entity_id', 'api_matches_have_canonical_status',
    'api_finished_matches_have_non_negative_scores', 'api_team_ids_are_source_prefixed',
    'api_match_ids_are_source_prefixed', 'api_normalization_did_not_fail_pipeline'
]) AS checks(name)
LEFT JOIN found ON found.check_name = name
GROUP BY name
