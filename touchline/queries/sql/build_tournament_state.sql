-- uses: group_standings
SELECT tournament_id, competition_year, group_id, team_id, team_name,
       if(rank_in_group <= 2, 'QUALIFIED', 'IN_CONTENTION') AS qualification_status
FROM group_standings
