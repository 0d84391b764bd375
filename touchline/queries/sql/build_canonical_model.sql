-- uses: dim_team, dim_player, fact_match, fact_match_event
SELECT table_name, source_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys
FROM (
    SELECT 'dim_team' AS table_name, source_name, team_id AS id FROM dim_team
    UNION ALL SELECT 'dim_player', source_name, player_id FROM dim_player
    UNION ALL SELECT 'fact_match', source_name, match_id FROM fact_match
    UNION ALL SELECT 'fact_match_event', source_name, event_id FROM fact_match_event
)
GROUP BY ALL
