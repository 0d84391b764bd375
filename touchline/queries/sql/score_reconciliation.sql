-- uses: credited_events
WITH finishes AS (
    FROM credited_events WHERE event_type = 'MATCH_FINISHED'
    QUALIFY record_no = max(record_no) OVER (PARTITION BY match_id)
), goals AS (
    SELECT match_id,
           count(*) FILTER (goal_for = 'home') AS counted_home,
           count(*) FILTER (goal_for = 'away') AS counted_away,
           count(*) FILTER (goal_for = 'nobody') AS unassigned_goals
    FROM credited_events GROUP BY match_id
)
SELECT match_id, home_score AS reported_home, away_score AS reported_away, counted_home, counted_away, unassigned_goals,
       CASE WHEN home_team_id IS NULL OR away_team_id IS NULL THEN 'no_teams'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
            WHEN home_score = counted_home AND away_score = counted_away AND unassigned_goals = 0 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM finishes JOIN goals USING (match_id)
