-- uses: matches_by_status, tournament_summary
SELECT tournament_id, competition_year, sum(match_count)::BIGINT AS match_count,
       coalesce(standings_rows, 0) AS standings_rows,
       coalesce(groups_generated, 0) AS groups_generated,
       coalesce(teams_in_state, 0) AS teams_in_state
FROM matches_by_status LEFT JOIN tournament_summary USING (tournament_id, competition_year)
GROUP BY ALL
