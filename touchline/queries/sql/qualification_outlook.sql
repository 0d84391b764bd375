-- uses: group_standings, group_stage_matches, white_space
WITH bounds AS (
    SELECT *, (
        SELECT count(*) FROM group_stage_matches AS game
        WHERE NOT played AND upper(trim(status, (FROM white_space))) <> 'CANCELLED'
          AND game.tournament_id = team.tournament_id AND game.competition_year = team.competition_year
          AND game.group_id = team.group_id AND team.team_id IN (home_team_id, away_team_id)
    ) AS matches_left
    FROM group_standings AS team
), rivals AS (
    SELECT tournament_id, competition_year, group_id, team.team_id, team.points, team.matches_left, team.rank_in_group,
           sum(rival.matches_left) = 0 AS complete,
           count(*) FILTER (rival.team_id <> team.team_id AND rival.points + 3 * rival.matches_left >= team.points)
               AS chasers,
           count(*) FILTER (rival.points > team.points + 3 * team.matches_left) AS out_of_reach
    FROM bounds AS team JOIN bounds AS rival USING (tournament_id, competition_year, group_id)
    GROUP BY ALL
)
SELECT tournament_id, competition_year, group_id, team_id, points, matches_left,
       points + 3 * matches_left AS max_points,
       CASE WHEN complete THEN if(rank_in_group <= 2, 'QUALIFIED', 'ELIMINATED')
            WHEN chasers < 2 THEN 'QUALIFIED'
            WHEN out_of_reach >= 2 THEN 'ELIMINATED'
            ELSE 'IN_CONTENTION' END AS outlook
FROM rivals
