-- uses: fact_match, team_identity_map
WITH listings AS (
    SELECT fact_match.*, home.canonical_team_id AS home_team, away.canonical_team_id AS away_team,
           try_cast(regexp_extract(match_date, '^\d{4}-\d\d-\d\d') AS DATE) AS played_on
    FROM fact_match
    JOIN team_identity_map AS home ON home.team_id = home_team_id
    JOIN team_identity_map AS away ON away.team_id = away_team_id
)
SELECT a.match_id AS match_a, b.match_id AS match_b, abs(a.played_on - b.played_on)::INT AS days_apart,
       CASE WHEN list_count([a.home_score, a.away_score, b.home_score, b.away_score]) = 4
            THEN a.home_score = b.home_score AND a.away_score = b.away_score END AS scores_agree
FROM listings AS a JOIN listings AS b USING (home_team, away_team)
WHERE a.match_id < b.match_id AND a.source_name <> b.source_name AND days_apart <= 1
