WITH cleaned AS (
    SELECT key_id, home_team_score AS home_score, away_team_score AS away_score,
           nullif(COLUMNS(* EXCLUDE (key_id, home_team_score, away_team_score)), '')
    FROM archive_matches WHERE match_id <> ''
), games AS (
    SELECT *, coalesce(home_team_code, home_team_id) AS home, coalesce(away_team_code, away_team_id) AS away,
           CASE WHEN home_score > away_score THEN home WHEN home_score < away_score THEN away END AS winner_team_id
    FROM cleaned
)
SELECT key_id, 'MATCH_SCHEDULED' AS event_type, 'archive:MATCH_SCHEDULED:' || match_id AS event_id,
       'MATCH' AS entity_type, match_id, tournament_id, tournament_name AS competition_name,
       try_cast(regexp_extract(concat(tournament_name, ' ', tournament_id), '(19|20)\d\d') AS INT) AS competition_year,
       home AS home_team_id, away AS away_team_id, stadium_name AS stadium, city_name AS host_city,
       stage_name AS stage, group_name AS group_id, match_date, 'FINISHED' AS status,
       home_score, away_score, winner_team_id
FROM games
UNION ALL BY NAME
SELECT key_id, 'MATCH_FINISHED' AS event_type, 'archive:MATCH_FINISHED:' || match_id || '-finished' AS event_id,
       'MATCH_EVENT' AS entity_type, match_id, home_score, away_score, winner_team_id,
       90 AS event_minute, score AS event_detail
FROM games
