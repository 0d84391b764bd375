-- uses: provider_items, provider_team_groups
SELECT doc_id, item_no, 'FOOTBALL_DATA_TEAM_' || source_entity_id AS team_id, texts['name'] AS team_name,
       coalesce(texts['tla'], texts['area.code']) AS country_code, texts['area.name'] AS confederation, group_id,
       coalesce(team_name IN ('Orvessia', 'Quelmark', 'Tessandor'), false) AS is_host, source_name, source_entity_id
FROM (SELECT *, texts['id'] AS source_entity_id FROM provider_items)
LEFT JOIN provider_team_groups USING (source_name, dataset, source_entity_id)
WHERE source_name = 'football_data' AND doc_kind = 'teams' AND source_entity_id IS NOT NULL
