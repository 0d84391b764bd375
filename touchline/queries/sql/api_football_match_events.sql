-- uses: provider_event_items
SELECT doc_id, item_no,
       concat('API_FOOTBALL_EVENT_', dataset, '_', source_entity_id, '_',
              row_number() OVER (PARTITION BY doc_id ORDER BY item_no)) AS event_id,
       'API_FOOTBALL_MATCH_' || texts['fixture.id'] AS match_id,
       integers['elapsed'] AS event_minute,
       event_type,
       'API_FOOTBALL_TEAM_' || texts['team.id'] AS team_id,
       'API_FOOTBALL_PLAYER_' || texts['player.id'] AS player_id,
       texts['player.name'] AS player_name,
       'API_FOOTBALL_PLAYER_' || texts['assist.id'] AS related_player_id,
       texts['assist.name'] AS related_player_name,
       coalesce(texts['detail'], texts['type']) AS event_detail,
       source_name,
       source_entity_id
FROM (SELECT *, coalesce(texts['id'], texts['elapsed'], 'unknown') AS source_entity_id FROM provider_event_items)
WHERE event_type IS NOT NULL AND match_id IS NOT NULL
