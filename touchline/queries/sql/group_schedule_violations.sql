-- uses: group_match_sides
WITH members AS (SELECT DISTINCT tournament_id, competition_year, group_id, team_id FROM group_match_sides),
due AS (
    SELECT one.*, other.team_id AS opponent_id
    FROM members AS one JOIN members AS other USING (tournament_id, competition_year, group_id)
    WHERE one.team_id <> other.team_id
)
SELECT 'group_size' AS check_name, tournament_id, competition_year, group_id, NULL::VARCHAR AS team_id,
       NULL::VARCHAR AS opponent_id, count(*) AS found
FROM members GROUP BY tournament_id, competition_year, group_id HAVING count(*) <> 4
UNION ALL
SELECT 'opponents_missing', tournament_id, competition_year, group_id, team_id, NULL, count(*)
FROM due ANTI JOIN group_match_sides USING (tournament_id, competition_year, group_id, team_id, opponent_id)
GROUP BY tournament_id, competition_year, group_id, team_id
UNION ALL
SELECT 'pair_repeated', tournament_id, competition_year, group_id, team_id, opponent_id, count(*)
FROM group_match_sides WHERE team_id < opponent_id
GROUP BY tournament_id, competition_year, group_id, team_id, opponent_id HAVING count(*) > 1
UNION ALL
SELECT 'team_in_several_groups', tournament_id, competition_year, NULL, team_id, NULL, count(*)
FROM members GROUP BY tournament_id, competition_year, team_id HAVING count(*) > 1
