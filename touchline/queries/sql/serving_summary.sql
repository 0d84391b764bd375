-- uses: quality_gate, group_standings
SELECT event_log_rows AS events_created,
       dim_team_rows AS teams,
       fact_match_rows AS matches,
       fact_match_event_rows AS match_events,
       standings_rows,
       (SELECT count(DISTINCT tournament_id) FROM group_standings) AS tournaments_found,
       (SELECT count(DISTINCT (tournament_id, group_id)) FROM group_standings) AS groups_generated,
       passed_checks AS quality_checks_passed,
       failed_checks AS quality_checks_failed
FROM quality_gate
