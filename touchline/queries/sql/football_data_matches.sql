-- uses: provider_match_items
SELECT doc_id, item_no,
       'FOOTBALL_DATA_MATCH_' || source_entity_id AS match_id,
       concat('FOOTBALL_DATA-', coalesce(texts['competition.id'], 'None'), '-',
              coalesce(competition_year::VARCHAR, 'None')) AS tournament_id,
       texts['competition.name'] AS competition_name,
       competition_year,
       'FOOTBALL_DATA_TEAM_' || texts['homeTeam.id'] AS home_team_id,
       'FOOTBALL_DATA_TEAM_' || texts['awayTeam.id'] AS away_team_id,
       texts['homeTeam.name'] AS home_team_name,
       texts['awayTeam.name'] AS away_team_name,
       NULL::VARCHAR AS stadium,
       NULL::VARCHAR AS host_city,
       texts['stage'] AS stage,
       texts['group'] AS group_id,
       texts['utcDate'] AS match_date,
       status,
       integers['score.fullTime.home'] AS home_score,
       integers['score.fullTime.away'] AS away_score,
       CASE WHEN home_score > away_score THEN home_team_id WHEN home_score < away_score THEN away_team_id END
           AS winner_team_id,
       source_name,
       source_entity_id
FROM (
    SELECT *, try_cast(regexp_extract(concat(texts['season.startDate'], ' ', texts['utcDate']), '(19|20)\d\d') AS INT)
        AS competition_year
    FROM provider_match_items WHERE source_name = 'football_data'
)
