-- The name and code keys under which each team id was ever registered.
-- uses: team_registrations, white_space
SELECT DISTINCT team_id,
       nullif(trim(regexp_replace(lower(team_name), '[' || spaces || ']+', ' ', 'g')), '') AS name_key,
       nullif(upper(trim(country_code, spaces)), '') AS code_key
FROM team_registrations, white_space AS padding(spaces)
WHERE trim(team_id, spaces) <> ''
