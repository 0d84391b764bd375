-- uses: schedule_items
SELECT doc_id, item_no, 'openfootball:TEAM_REGISTERED:' || team_id AS event_id, team_id,
       texts['name'] AS team_name, texts['fifa_code'] AS country_code, texts['confed'] AS confederation,
       nullif(replace(texts['group'], 'Group ', ''), '') AS group_id,
       coalesce(team_name IN ('Orvessia', 'Quelmark', 'Tessandor'), false) AS is_host
FROM (SELECT *, coalesce(nullif(texts['fifa_code'], ''), nullif(texts['name'], '')) AS team_id FROM schedule_items)
WHERE doc_kind = 'teams' AND team_id IS NOT NULL
