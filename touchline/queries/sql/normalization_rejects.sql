-- uses: document_lists, provider_items, provider_event_items
SELECT doc_id, 0 AS item_no, source_name, doc_kind, if(document IS NULL, 'unparseable', 'wrong_shape') AS reason
FROM document_lists WHERE source_name <> 'openfootball' AND json_type(listed) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT doc_id, item_no, source_name, doc_kind,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN doc_kind = 'events' AND event_type IS NULL THEN 'unmapped_type'
            WHEN doc_kind = 'standings' THEN NULL
            WHEN texts[CASE WHEN source_name = 'football_data' THEN 'id' WHEN doc_kind = 'teams' THEN 'team.id'
                            ELSE 'fixture.id' END] IS NULL THEN 'missing_id'
       END AS reason
FROM provider_items LEFT JOIN (SELECT doc_id, item_no, event_type FROM provider_event_items) USING (doc_id, item_no)
WHERE reason IS NOT NULL
