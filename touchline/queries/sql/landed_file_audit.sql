WITH files AS (
    SELECT file_path, body, CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS source_name,
           lower(split_part(file_path, '/', -1)) AS file_name
    FROM landed_documents QUALIFY doc_id = max(doc_id) OVER (PARTITION BY file_path)
), kinds AS (
    SELECT 'api_football' AS source_name, unnest(['fixtures', 'teams', 'standings', 'events']) AS doc_kind
    UNION ALL SELECT 'football_data', unnest(['matches', 'teams', 'standings'])
    UNION ALL SELECT 'openfootball', unnest(['matches', 'teams'])
), known_names AS (
    SELECT *, doc_kind || '_raw.json' AS file_name FROM kinds
    UNION ALL VALUES ('openfootball', 'matches', 'cup.json'), ('openfootball', 'teams', 'cup.teams.json')
), opened AS (
    SELECT *, json_extract(try_cast(body AS JSON),
                           CASE WHEN doc_kind IS NOT NULL AND source_name = 'api_football' THEN '$.response'
                                WHEN source_name = 'openfootball' AND doc_kind = 'teams' THEN '$'
                                ELSE '$.' || doc_kind END) AS listed
    FROM files LEFT JOIN known_names USING (source_name, file_name)
)
SELECT file_path, source_name, doc_kind,
       CASE WHEN doc_kind IS NULL THEN 'ignored' WHEN json_type(listed) = 'ARRAY' THEN 'read' ELSE 'unreadable' END AS outcome,
       coalesce(json_array_length(listed), 0)::BIGINT AS record_count
FROM opened
