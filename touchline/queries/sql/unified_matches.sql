-- uses: fact_match, cross_source_match_links, team_identity_map, white_space
WITH RECURSIVE links AS (
    SELECT match_a, match_b FROM cross_source_match_links UNION SELECT match_b, match_a FROM cross_source_match_links
), reached AS (
    SELECT match_id, match_id AS other_id FROM fact_match
    UNION
    SELECT match_id, match_b FROM reached JOIN links ON match_a = other_id
), members AS (
    SELECT *,
           home_score IS NOT NULL AND away_score IS NOT NULL
               AND upper(trim(status, (FROM white_space))) IN ('FINISHED', 'FT', 'AET', 'PEN', 'COMPLETED') AS played,
           coalesce(list_position(['sample', 'api_football', 'football_data', 'openfootball', 'archive'], source_name), 6)
               AS priority
    FROM fact_match JOIN (SELECT match_id, min(other_id) AS set_id FROM reached GROUP BY match_id) USING (match_id)
), match_sets AS (
    SELECT list(match_id ORDER BY priority, match_id) AS member_ids,
           first(match_id ORDER BY played DESC, priority, match_id) AS result_match_id,
           first(stadium ORDER BY stadium IS NULL, priority, match_id) AS stadium,
           count(DISTINCT (home_score, away_score)) FILTER (played) > 1 AS disputed
    FROM members GROUP BY set_id
)
SELECT head.match_id, head.source_name, head.tournament_id, head.competition_year, head.match_date,
       coalesce(home.canonical_team_id, head.home_team_id) AS home_team_id,
       coalesce(away.canonical_team_id, head.away_team_id) AS away_team_id,
       match_sets.stadium, result.status, result.home_score, result.away_score, result_match_id, disputed, member_ids
FROM match_sets
JOIN fact_match AS head ON head.match_id = member_ids[1]
JOIN fact_match AS result ON result.match_id = result_match_id
LEFT JOIN team_identity_map AS home ON home.team_id = head.home_team_id
LEFT JOIN team_identity_map AS away ON away.team_id = head.away_team_id
