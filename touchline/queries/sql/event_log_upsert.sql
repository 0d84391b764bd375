-- uses: surviving_events, feed_envelopes
SELECT event_id, if(event_id IN (SELECT event_id FROM event_log), 'updated', 'inserted') AS action,
       event_type, match_id, team_id, player_id, source_timestamp
FROM feed_envelopes
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY record_no DESC)
UNION ALL
SELECT event_id, 'kept', event_type, match_id, team_id, player_id, source_timestamp
FROM surviving_events ANTI JOIN feed_envelopes USING (event_id)
