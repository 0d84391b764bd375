-- Current match events, each goal with the side that it counts for.
-- uses: current_match_events
SELECT *, CASE WHEN event_type IS DISTINCT FROM 'GOAL_SCORED' THEN NULL
               WHEN team_id = home_team_id THEN 'home'
               WHEN team_id = away_team_id THEN 'away'
               ELSE 'nobody' END AS goal_for
FROM current_match_events
