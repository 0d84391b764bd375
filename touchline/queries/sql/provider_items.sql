-- A provider's list elements, with maps from path to cleaned text and from path to integer.
-- uses: document_items, provider_values
SELECT * FROM document_items
LEFT JOIN (
    SELECT doc_id, item_no,
           map_from_entries(list((path, as_text))) AS texts, map_from_entries(list((path, as_integer))) AS integers
    FROM provider_values GROUP BY ALL
) USING (doc_id, item_no)
WHERE source_name <> 'openfootball'
