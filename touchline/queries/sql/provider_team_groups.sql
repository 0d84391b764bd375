-- uses: provider_items, provider_values
WITH memberships AS (
    SELECT source_name, dataset, as_text AS source_entity_id, doc_id, item_no, node_no,
           texts[if(source_name = 'api_football', replace(path, 'team.id', 'group'), 'group')] AS listed_group
    FROM provider_items JOIN provider_values USING (doc_id, item_no)
    WHERE doc_kind = 'standings' AND regexp_replace(path, '\d', '', 'g')
        = if(source_name = 'api_football', 'league.standings[][].team.id', 'table[].team.id')
)
SELECT source_name, dataset, source_entity_id, last(listed_group ORDER BY doc_id, item_no, node_no) AS group_id
FROM memberships WHERE source_entity_id IS NOT NULL AND listed_group IS NOT NULL
GROUP BY ALL
