-- uses: credited_events
SELECT source_event_id, match_id, row_number() OVER so_far AS sequence_no, event_type, event_minute, team_id,
       count(*) FILTER (goal_for = 'home') OVER so_far AS home_goals,
       count(*) FILTER (goal_for = 'away') OVER so_far AS away_goals
FROM credited_events
WHERE event_type IN ('MATCH_STARTED', 'GOAL_SCORED', 'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION', 'MATCH_FINISHED')
WINDOW so_far AS (PARTITION BY match_id ORDER BY event_minute NULLS LAST, source_event_id)
