-- The documents that hold a list, with their parsed body and whatever lies where the list should be.
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document,
       json_extract(document, CASE WHEN source_name = 'api_football' THEN '$.response'
                                   WHEN source_name = 'openfootball' AND doc_kind = 'teams' THEN '$'
                                   ELSE '$.' || doc_kind END) AS listed
FROM landed_documents
WHERE source_name = 'api_football' AND doc_kind IN ('fixtures', 'teams', 'standings', 'events')
   OR source_name = 'football_data' AND doc_kind IN ('matches', 'teams', 'standings')
   OR source_name = 'openfootball' AND doc_kind IN ('matches', 'teams')
