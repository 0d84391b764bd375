-- Both providers' match elements that have an id, with their status codes and canonical status.
-- uses: provider_items
WITH meanings AS (
    SELECT status, unnest(codes) AS code FROM (VALUES
        ('FINISHED', ['FT', 'AET', 'PEN', 'FINISHED', 'MATCH FINISHED', 'COMPLETED']),
        ('SCHEDULED', ['NS', 'TIMED', 'SCHEDULED', 'NOT STARTED']),
        ('LIVE', ['1H', '2H', 'HT', 'LIVE', 'IN_PLAY', 'ET', 'BT', 'INT']),
        ('POSTPONED', ['PST', 'POSTPONED']),
        ('CANCELLED', ['CANC', 'CANCELLED', 'ABD', 'ABANDONED', 'SUSPENDED'])
    ) AS statuses(status, codes)
), coded AS (
    SELECT *, texts['fixture.id'] AS source_entity_id,
           upper(texts['fixture.status.short']) AS first_code, upper(texts['fixture.status.long']) AS second_code
    FROM provider_items WHERE source_name = 'api_football' AND doc_kind = 'fixtures'
    UNION ALL
    SELECT *, texts['id'], upper(texts['status']), NULL
    FROM provider_items WHERE source_name = 'football_data' AND doc_kind = 'matches'
)
SELECT coded.*, coalesce(by_first.status, by_second.status, 'UNKNOWN') AS status
FROM coded
LEFT JOIN meanings AS by_first ON by_first.code = first_code
LEFT JOIN meanings AS by_second ON by_second.code = second_code
WHERE source_entity_id IS NOT NULL
