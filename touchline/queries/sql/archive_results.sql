SELECT match_id, nullif(tournament_id, '') AS tournament_id, played_on AS match_date, home_team_id, away_team_id,
       home_team_score AS home_score, away_team_score AS away_score,
       CASE WHEN home_score > away_score THEN 'home' WHEN home_score = away_score THEN 'draw' ELSE 'away' END AS outcome
FROM (
    SELECT *, try_cast(regexp_extract(match_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS played_on
    FROM archive_matches QUALIFY key_id = max(key_id) OVER (PARTITION BY match_id)
)
WHERE match_id <> '' AND home_team_id <> '' AND away_team_id <> '' AND home_team_id <> away_team_id
  AND home_team_score >= 0 AND away_team_score >= 0 AND played_on IS NOT NULL
