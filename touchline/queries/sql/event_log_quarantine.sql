-- uses: log_entries, in_match_entries, event_log_violations, dim_team
WITH judged AS (
    SELECT event_id, source_name, batch_id,
           CASE WHEN payload IS NULL THEN 'bad_payload'
                WHEN event_type IN (SELECT offender FROM event_log_violations WHERE check_name = 'event_type_valid')
                    THEN 'bad_event_type'
                WHEN event_id <> source_name || ':' || event_type || ':' || entity_id THEN 'bad_event_id'
                WHEN event_type NOT IN (SELECT event_type FROM in_match_entries) THEN NULL
                WHEN match_id IS NULL THEN 'missing_match_id'
                WHEN team_id IS NOT NULL AND NOT EXISTS (FROM dim_team WHERE team_id = log_entries.team_id)
                    THEN 'unknown_team'
           END AS error_reason
    FROM log_entries
)
SELECT * FROM judged WHERE error_reason IS NOT NULL
