-- uses: team_keys
WITH RECURSIVE links AS (
    SELECT one.team_id, other.team_id AS other_id FROM team_keys AS one JOIN team_keys AS other USING (name_key)
    UNION
    SELECT one.team_id, other.team_id FROM team_keys AS one JOIN team_keys AS other USING (code_key)
), reached AS (
    SELECT team_id, team_id AS other_id FROM team_keys
    UNION
    SELECT reached.team_id, links.other_id FROM reached JOIN links ON links.team_id = reached.other_id
)
SELECT team_id, min(other_id) AS canonical_team_id, count(*) AS linked_ids FROM reached GROUP BY team_id
