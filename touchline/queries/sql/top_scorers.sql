-- uses: current_match_events
WITH scored AS (
    FROM current_match_events WHERE event_type = 'GOAL_SCORED' AND tournament_id IS NOT NULL
), scorers AS (
    SELECT tournament_id, player_id,
           (SELECT arg_max_null(family_name, key_id) FROM archive_players WHERE player_id = goal.player_id)
               AS family_name,
           count(*) AS goals,
           (SELECT count(*) FROM scored WHERE tournament_id = goal.tournament_id AND related_player_id = goal.player_id)
               AS assists
    FROM scored AS goal WHERE player_id IS NOT NULL GROUP BY tournament_id, player_id
)
SELECT *, rank() OVER (PARTITION BY tournament_id ORDER BY goals DESC, assists DESC) AS scorer_rank
FROM scorers QUALIFY scorer_rank <= 3
