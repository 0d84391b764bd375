-- One row per list element, with the document's own name and competition.
-- uses: document_lists
SELECT doc_id, source_name, dataset, doc_kind, document -> 'competition' AS competition, document -> 'name' AS title,
       unnest(range(1, json_array_length(listed)::BIGINT + 1))::INT AS item_no, unnest(listed -> '$[*]') AS item
FROM document_lists WHERE json_type(listed) = 'ARRAY'
