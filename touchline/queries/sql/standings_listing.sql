-- uses: group_standings, white_space
SELECT * FROM group_standings WHERE competition_year = 2024 AND trim(group_id, (FROM white_space)) = 'A'
