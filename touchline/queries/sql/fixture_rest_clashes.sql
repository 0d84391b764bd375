-- uses: current_fixtures, white_space
WITH appearances AS (
    SELECT DISTINCT unnest([home_team_id, away_team_id]) AS team_id, match_id, tournament_id,
           epoch(try_cast(regexp_extract(
               match_date, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)$'
           ) AS TIMESTAMPTZ))::BIGINT AS kick_off
    FROM current_fixtures
    WHERE upper(trim(coalesce(status, ''), (FROM white_space))) NOT IN ('POSTPONED', 'CANCELLED')
)
SELECT team_id, match_id, tournament_id, lag(match_id) OVER in_order AS previous_match_id,
       (kick_off - lag(kick_off) OVER in_order) // 60 AS rest_minutes
FROM appearances
WHERE team_id <> '' AND tournament_id IS NOT NULL AND kick_off IS NOT NULL
WINDOW in_order AS (PARTITION BY team_id, tournament_id ORDER BY kick_off, match_id)
QUALIFY rest_minutes < 72 * 60
