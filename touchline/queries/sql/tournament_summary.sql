-- uses: group_standings
SELECT tournament_id, competition_year, count(*) AS standings_rows,
       count(DISTINCT group_id) AS groups_generated, count(DISTINCT team_id) AS teams_in_state
FROM group_standings
GROUP BY ALL
