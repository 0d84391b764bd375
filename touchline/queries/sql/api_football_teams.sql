-- uses: provider_items, provider_team_groups
SELECT doc_id, item_no, 'API_FOOTBALL_TEAM_' || source_entity_id AS team_id, texts['team.name'] AS team_name,
       texts['team.code'] AS country_code, texts['team.country'] AS confederation, group_id,
       coalesce(team_name IN ('Orvessia', 'Quelmark', 'Tessandor'), false) AS is_host, source_name, source_entity_id
FROM (SELECT *, texts['team.id'] AS source_entity_id FROM provider_items)
LEFT JOIN provider_team_groups USING (source_name, dataset, source_entity_id)
WHERE source_name = 'api_football' AND doc_kind = 'teams' AND source_entity_id IS NOT NULL
