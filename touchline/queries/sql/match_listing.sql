-- uses: mart_match_center, white_space
SELECT * FROM mart_match_center
WHERE 'ORV0' IN (home_team_id, away_team_id) AND trim(status, (FROM white_space)) = 'FINISHED'
