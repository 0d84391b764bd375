-- uses: match_reports
WITH statements AS (
    FROM (
        SELECT * REPLACE (home_score::VARCHAR AS home_score, away_score::VARCHAR AS away_score)
        FROM match_reports WHERE match_id IS NOT NULL
    )
    UNPIVOT (stated FOR field_name IN (
        tournament_id, home_team_id, away_team_id, stadium, group_id, home_score, away_score, winner_team_id
    ))
), opinions AS (
    FROM statements QUALIFY place = min(place) OVER (PARTITION BY match_id, field_name, source_name)
)
SELECT match_id, field_name, count(*) AS source_count, count(DISTINCT stated) AS value_count,
       arg_min(stated, place) AS chosen_value
FROM opinions
GROUP BY ALL HAVING value_count > 1
