-- uses: group_standings, group_match_sides
WITH dated AS (
    SELECT *, left(match_date, 10) AS played_on FROM group_match_sides
    WHERE played AND regexp_full_match(played_on, '\d{4}-\d{2}-\d{2}')
), tables AS (
    SELECT team.tournament_id, team.competition_year, team.group_id, team.team_id, team_name, match_day,
           count(scored) AS matches_played,
           coalesce(sum(scored), 0)::BIGINT AS goals_for,
           coalesce(sum(scored) - sum(conceded), 0)::BIGINT AS goal_difference,
           3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points
    FROM group_standings AS team
    JOIN (SELECT DISTINCT tournament_id, competition_year, group_id, played_on AS match_day FROM dated)
        USING (tournament_id, competition_year, group_id)
    LEFT JOIN dated
        ON dated.tournament_id = team.tournament_id AND dated.competition_year = team.competition_year
       AND dated.group_id = team.group_id AND dated.team_id = team.team_id AND played_on <= match_day
    GROUP BY ALL
)
SELECT * EXCLUDE (team_name), row_number() OVER (
    PARTITION BY tournament_id, competition_year, group_id, match_day
    ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name NULLS LAST, team_id
) AS rank_in_group
FROM tables
