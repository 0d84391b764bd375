-- uses: white_space
SELECT 'TEAM' AS entity_type, key_id, 'archive:TEAM_REGISTERED:' || team_id AS event_id, team_id,
       nullif(team_name, '') AS team_name, nullif(team_code, '') AS country_code,
       nullif(confederation_code, '') AS confederation
FROM archive_teams WHERE team_id <> ''
UNION ALL BY NAME
SELECT 'PLAYER' AS entity_type, key_id, 'archive:PLAYER_REGISTERED:' || player_id AS event_id, player_id,
       trim(concat(given_name, ' ', family_name), (FROM white_space)) AS player_name,
       CASE 1 WHEN goal_keeper THEN 'Goalkeeper' WHEN defender THEN 'Defender' WHEN midfielder THEN 'Midfielder'
              WHEN forward THEN 'Forward' END AS position,
       nullif(birth_date, '') AS birth_date
FROM archive_players WHERE player_id <> ''
