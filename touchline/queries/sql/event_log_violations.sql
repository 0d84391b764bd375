-- uses: fact_match_event, dim_team
SELECT 'event_id_unique' AS check_name, event_id AS offender, count(*) AS row_count
FROM event_log GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'event_type_valid', event_type, count(*) FROM event_log
WHERE event_type NOT IN ('TEAM_REGISTERED', 'PLAYER_REGISTERED', 'MATCH_SCHEDULED', 'MATCH_STARTED', 'GOAL_SCORED',
                         'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION', 'MATCH_FINISHED', 'STANDING_UPDATED',
                         'TEAM_QUALIFIED', 'TEAM_ELIMINATED', 'BRACKET_UPDATED')
GROUP BY ALL
UNION ALL
SELECT 'match_id_present_for_match_events', event_id, count(*) FROM fact_match_event WHERE match_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'team_id_exists_when_needed', team_id, count(*) FROM fact_match_event ANTI JOIN dim_team USING (team_id)
WHERE team_id IS NOT NULL GROUP BY ALL
