-- uses: mart_match_center
SELECT * FROM mart_match_center WHERE match_id = 'M-0'
