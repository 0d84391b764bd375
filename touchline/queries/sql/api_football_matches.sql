-- uses: provider_match_items, provider_round_labels
SELECT doc_id, item_no,
       'API_FOOTBALL_MATCH_' || source_entity_id AS match_id,
       concat('API_FOOTBALL-', coalesce(texts['league.id'], 'None'), '-',
              coalesce(integers['league.season']::VARCHAR, 'None')) AS tournament_id,
       texts['league.name'] AS competition_name,
       integers['league.season'] AS competition_year,
       'API_FOOTBALL_TEAM_' || texts['teams.home.id'] AS home_team_id,
       'API_FOOTBALL_TEAM_' || texts['teams.away.id'] AS away_team_id,
       texts['teams.home.name'] AS home_team_name,
       texts['teams.away.name'] AS away_team_name,
       texts['fixture.venue.name'] AS stadium,
       texts['fixture.venue.city'] AS host_city,
       stage,
       group_id,
       texts['fixture.date'] AS match_date,
       status,
       integers[score_node || '.home'] AS home_score,
       integers[score_node || '.away'] AS away_score,
       CASE WHEN home_score > away_score THEN home_team_id WHEN home_score < away_score THEN away_team_id END
           AS winner_team_id,
       source_name,
       source_entity_id
FROM (
    SELECT *, if(coalesce(integers['goals.home'], integers['goals.away']) IS NULL, 'score.fulltime', 'goals')
        AS score_node
    FROM provider_match_items WHERE source_name = 'api_football'
)
JOIN provider_round_labels ON round_label IS NOT DISTINCT FROM texts['league.round']
