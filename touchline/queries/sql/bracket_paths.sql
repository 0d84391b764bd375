-- uses: schedule_match_events
WITH RECURSIVE links AS (
    SELECT DISTINCT doc_id, feeder.item_no AS from_item, fed.item_no AS to_item
    FROM schedule_match_events AS feeder JOIN schedule_match_events AS fed USING (doc_id)
    WHERE feeder.item_no IN (try_cast(regexp_extract(fed.home_team_id, '^W(\d+)$', 1) AS INT),
                             try_cast(regexp_extract(fed.away_team_id, '^W(\d+)$', 1) AS INT))
), walks AS (
    SELECT *, 1 AS wins FROM links
    UNION
    SELECT walks.doc_id, walks.from_item, links.to_item, wins + 1
    FROM walks JOIN links ON links.doc_id = walks.doc_id AND links.from_item = walks.to_item
    WHERE wins < (SELECT max(item_no) FROM schedule_match_events)
)
SELECT walks.doc_id, from_item, to_item, min(wins) AS wins_needed, stage AS to_stage
FROM walks JOIN schedule_match_events AS reached ON reached.doc_id = walks.doc_id AND item_no = to_item
WHERE from_item <> to_item
GROUP BY ALL
