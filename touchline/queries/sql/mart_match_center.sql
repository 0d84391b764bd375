-- uses: fact_match, dim_team
SELECT fact_match.* REPLACE (
    coalesce(home_team_name, home.team_name) AS home_team_name,
    coalesce(away_team_name, away.team_name) AS away_team_name
)
FROM fact_match
LEFT JOIN dim_team AS home ON home.team_id = home_team_id
LEFT JOIN dim_team AS away ON away.team_id = away_team_id
