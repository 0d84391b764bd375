-- uses: group_standings, group_match_sides, group_stage_matches, fact_match_event
WITH cards AS (
    SELECT DISTINCT event_id, event_type, match_id, team_id FROM fact_match_event
    WHERE event_type IN ('YELLOW_CARD', 'RED_CARD')
), separated AS (
    SELECT *, (
        SELECT 3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded)
        FROM group_match_sides AS side JOIN group_standings AS rival USING (tournament_id, competition_year, group_id)
        WHERE played AND rival.team_id = side.opponent_id AND rival.team_id <> team.team_id
          AND side.tournament_id = team.tournament_id AND side.competition_year = team.competition_year
          AND side.group_id = team.group_id AND side.team_id = team.team_id
          AND rival.points = team.points AND rival.goal_difference = team.goal_difference
          AND rival.goals_for = team.goals_for
    ) AS head_to_head_points, (
        SELECT -count(*) FILTER (event_type = 'YELLOW_CARD') - 4 * count(*) FILTER (event_type = 'RED_CARD')
        FROM cards JOIN group_stage_matches AS game USING (match_id)
        WHERE played AND cards.team_id = team.team_id AND game.tournament_id = team.tournament_id
          AND game.competition_year = team.competition_year AND game.group_id = team.group_id
    ) AS fair_play_points
    FROM group_standings AS team
)
SELECT tournament_id, competition_year, group_id, team_id, rank_in_group AS basic_rank,
       head_to_head_points, fair_play_points,
       row_number() OVER (
           PARTITION BY tournament_id, competition_year, group_id
           ORDER BY points DESC, goal_difference DESC, goals_for DESC, head_to_head_points DESC,
                    fair_play_points DESC, rank_in_group
       ) AS full_rank
FROM separated
