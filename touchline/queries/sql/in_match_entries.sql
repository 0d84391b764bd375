-- The log rows of the six in-match event types.
-- uses: log_entries
SELECT * FROM log_entries
WHERE event_type IN ('MATCH_STARTED', 'GOAL_SCORED', 'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION', 'MATCH_FINISHED')
