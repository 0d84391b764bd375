-- uses: live_records, current_fixtures
SELECT source_event_id, latest.record_no, match_id, tournament_id, home_team_id, away_team_id, event_type,
       event_minute, team_id, player_id, related_player_id, home_score, away_score, event_time
FROM (
    FROM live_records WHERE source_event_id <> '' QUALIFY record_no = max(record_no) OVER (PARTITION BY source_event_id)
) AS latest
LEFT JOIN current_fixtures USING (match_id)
WHERE match_id IS NOT NULL
