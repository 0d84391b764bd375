-- uses: group_standings, tournament_summary
SELECT tournament_id, competition_year, group_id, team_id, points, goal_difference, goals_for,
       row_number() OVER (
           PARTITION BY tournament_id, competition_year
           ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name NULLS LAST, team_id, group_id
       ) AS third_rank,
       pow(2, ceil(log2(2 * groups_generated)))::BIGINT - 2 * groups_generated AS open_places,
       third_rank <= open_places AS advances
FROM group_standings JOIN tournament_summary USING (tournament_id, competition_year)
WHERE rank_in_group = 3
