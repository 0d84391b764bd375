-- Every scalar in a provider's list elements and competition, by path, cleaned as text and as an integer.
-- uses: document_items, white_space
WITH nodes AS (
    SELECT doc_id, item_no, node.id AS node_no, substr(node.fullkey, 3) AS path, node.type AS kind,
           trim(node.value ->> '$', (FROM white_space)) AS written
    FROM document_items, json_tree(json_object('item', item, 'competition', competition)) AS node
    WHERE source_name <> 'openfootball' AND node.type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT doc_id, item_no, node_no, regexp_replace(path, '^item\.', '') AS path,
       CASE WHEN kind <> 'DOUBLE' AND lower(written) NOT IN ('', 'none', 'nan', 'null') THEN written END AS as_text,
       CASE WHEN kind = 'VARCHAR' THEN try_cast(regexp_extract(written, '^[+-]?\d+$') AS INT)
            ELSE try_cast(trunc(try_cast(written AS DOUBLE)) AS INT) END AS as_integer
FROM nodes
