-- uses: dim_team, dim_player, fact_match, fact_match_event, group_standings, mart_team_performance, tournament_summary
SELECT 'event_log' AS object_name, 'event_log' AS layer, 'table' AS object_type, count(*) AS row_count FROM event_log
UNION ALL SELECT 'dim_team', 'canonical', 'table', count(*) FROM dim_team
UNION ALL SELECT 'dim_player', 'canonical', 'table', count(*) FROM dim_player
UNION ALL SELECT 'fact_match', 'canonical', 'table', count(*) FROM fact_match
UNION ALL SELECT 'fact_match_event', 'canonical', 'table', count(*) FROM fact_match_event
UNION ALL SELECT 'state_group_standings', 'state', 'table', count(*) FROM group_standings
UNION ALL SELECT 'state_qualification_status', 'state', 'table', count(*) FROM group_standings
UNION ALL SELECT 'mart_group_standings', 'marts', 'table', count(*) FROM group_standings
UNION ALL SELECT 'mart_match_center', 'marts', 'table', count(*) FROM fact_match
UNION ALL SELECT 'mart_team_performance', 'marts', 'table', count(*) FROM mart_team_performance
UNION ALL SELECT 'source_contribution_report', 'quality', 'table', count(DISTINCT source_name) FROM event_log
UNION ALL SELECT 'quality_report', 'quality', 'table', 1
UNION ALL SELECT 'latest_quality_status', 'quality', 'view', 1
UNION ALL SELECT 'source_contribution_summary', 'quality', 'view', count(DISTINCT source_name) FROM event_log
UNION ALL SELECT 'tournament_summary', 'marts', 'view', count(*) FROM tournament_summary
