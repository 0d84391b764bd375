-- uses: group_match_sides, group_stage_matches, dim_team
WITH tallies AS (
    SELECT tournament_id, competition_year, side.group_id, side.team_id,
           if(dim_team.team_id IS NULL, side.team_id, dim_team.team_name) AS team_name,
           count(*) FILTER (played) AS matches_played,
           count(*) FILTER (played AND scored > conceded) AS wins,
           count(*) FILTER (played AND scored = conceded) AS draws,
           count(*) FILTER (played AND scored < conceded) AS losses,
           sum(if(played, scored, 0))::BIGINT AS goals_for,
           sum(if(played, conceded, 0))::BIGINT AS goals_against
    FROM group_match_sides AS side LEFT JOIN dim_team ON side.team_id = dim_team.team_id
    GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_difference, 3 * wins + draws AS points,
       row_number() OVER (
           PARTITION BY tournament_id, competition_year, group_id
           ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name NULLS LAST, team_id
       ) AS rank_in_group
FROM tallies SEMI JOIN (FROM group_stage_matches WHERE played) USING (tournament_id, competition_year, group_id)
