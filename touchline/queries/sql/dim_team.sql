-- uses: team_registrations
SELECT * EXCLUDE (ingestion_timestamp, place)
FROM team_registrations
QUALIFY place = min(place) OVER (PARTITION BY team_id)
