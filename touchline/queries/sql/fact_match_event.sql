-- uses: in_match_entries
SELECT event_id,
       match_id,
       try_cast(regexp_extract(payload -> 'event_minute', '^-?\d+$') AS INT) AS event_minute,
       event_type,
       payload ->> 'team_id' AS team_id,
       payload ->> 'player_id' AS player_id,
       payload ->> 'player_name' AS player_name,
       payload ->> 'related_player_id' AS related_player_id,
       payload ->> 'related_player_name' AS related_player_name,
       payload ->> 'event_detail' AS event_detail,
       source_name,
       payload ->> 'source_entity_id' AS source_entity_id
FROM in_match_entries
