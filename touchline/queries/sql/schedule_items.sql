-- The schedule's object elements, with a map of those members that are text or integers.
-- uses: document_items
SELECT * REPLACE (CASE WHEN json_type(title) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN title ->> '$' END AS title),
       map_from_entries([
           (member, item ->> member) FOR member IN json_keys(item)
           IF json_type(item, member) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
       ]) AS texts
FROM document_items
WHERE source_name = 'openfootball' AND json_type(item) = 'OBJECT'
