-- uses: check_verdicts, dim_team, fact_match, fact_match_event, group_standings
SELECT if(bool_and(passed), 'passed', 'failed') AS status,
       count(*) AS total_checks,
       count(*) FILTER (passed) AS passed_checks,
       count(*) FILTER (NOT passed) AS failed_checks,
       coalesce(list(check_name ORDER BY check_name) FILTER (NOT passed), []) AS failed_names,
       (SELECT count(*) FROM event_log) AS event_log_rows,
       (SELECT count(*) FROM dim_team) AS dim_team_rows,
       (SELECT count(*) FROM fact_match) AS fact_match_rows,
       (SELECT count(*) FROM fact_match_event) AS fact_match_event_rows,
       (SELECT count(*) FROM group_standings) AS standings_rows,
       (SELECT count(DISTINCT source_name) FROM event_log) AS contribution_rows,
       bool_and(passed) AS published
FROM check_verdicts
