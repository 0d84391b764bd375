-- uses: schedule_items
SELECT doc_id, item_no, 'openfootball:MATCH_SCHEDULED:' || match_id AS event_id, match_id,
       'OPENFOOTBALL-' || dataset AS tournament_id, title AS competition_name,
       try_cast(regexp_extract(title, '(19|20)\d\d') AS INT) AS competition_year,
       texts['team1'] AS home_team_id, texts['team2'] AS away_team_id,
       texts['ground'] AS stadium, texts['ground'] AS host_city, texts['round'] AS stage,
       nullif(replace(texts['group'], 'Group ', ''), '') AS group_id,
       texts['date'] AS match_date, 'SCHEDULED' AS status
FROM (SELECT *, printf('OF-%s-%03d', dataset, item_no) AS match_id FROM schedule_items)
WHERE doc_kind = 'matches'
