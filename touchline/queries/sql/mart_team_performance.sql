-- uses: group_standings
SELECT tournament_id, competition_year, team_id, team_name,
       count(DISTINCT group_id) AS groups_played,
       sum(COLUMNS(['matches_played', 'wins', 'draws', 'losses', 'goals_for', 'goals_against', 'goal_difference',
                    'points']))::BIGINT,
       min(rank_in_group) AS best_rank_in_group
FROM group_standings
GROUP BY ALL
