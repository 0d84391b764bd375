-- uses: dim_team, fact_match, fact_match_event
SELECT source_name,
       (SELECT count(team_id) FROM dim_team WHERE source_name = log.source_name) AS teams_count,
       (SELECT count(match_id) FROM fact_match WHERE source_name = log.source_name) AS matches_count,
       (SELECT count(DISTINCT event_id) FROM fact_match_event WHERE source_name = log.source_name)
           AS match_events_count,
       (SELECT count(*) FROM fact_match WHERE source_name = log.source_name AND status = 'FINISHED')
           AS finished_matches_count,
       (SELECT count(*) FROM fact_match WHERE source_name = log.source_name AND status = 'SCHEDULED')
           AS scheduled_matches_count,
       (SELECT count(*) FROM fact_match WHERE source_name = log.source_name AND status = 'LIVE') AS live_matches_count,
       count(DISTINCT event_id) AS event_log_count
FROM event_log AS log
GROUP BY source_name
