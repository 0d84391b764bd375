-- uses: team_registrations
WITH winners AS (
    SELECT moment.ingestion_timestamp AS valid_from, min(known.place) AS place
    FROM (SELECT DISTINCT team_id, ingestion_timestamp FROM team_registrations) AS moment
    JOIN team_registrations AS known
      ON known.team_id = moment.team_id AND known.ingestion_timestamp <= moment.ingestion_timestamp
    GROUP BY moment.team_id, moment.ingestion_timestamp
), states AS (
    SELECT team_registrations.* EXCLUDE (ingestion_timestamp, place), valid_from,
           json_array(team_name, country_code, confederation, group_id, is_host, source_name, source_entity_id) AS state
    FROM winners JOIN team_registrations USING (place)
), versions AS (
    SELECT * EXCLUDE (state) FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY team_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY team_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
FROM versions
