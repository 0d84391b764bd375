-- uses: group_standings, mart_match_center, mart_team_performance
SELECT mart_name, tournament_id, competition_year, count(*) AS row_count, sum(scored)::BIGINT AS goals
FROM (
    SELECT 'mart_group_standings' AS mart_name, tournament_id, competition_year, goals_for AS scored
    FROM group_standings
    UNION ALL
    SELECT 'mart_team_performance', tournament_id, competition_year, goals_for FROM mart_team_performance
    UNION ALL
    SELECT 'mart_match_center', tournament_id, competition_year,
           coalesce(home_score::BIGINT, 0) + coalesce(away_score, 0)
    FROM mart_match_center
)
GROUP BY ALL
