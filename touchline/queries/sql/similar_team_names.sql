-- uses: team_keys
WITH names AS (
    SELECT DISTINCT name_key AS name FROM team_keys WHERE name_key IS NOT NULL
), candidates AS (
    -- levenshtein counts bytes, so each character that is not ASCII first gets a one-byte stand-in of its own.
    SELECT a.name AS name_a, b.name AS name_b,
           list_distinct(regexp_extract_all(a.name || b.name, '[^\x00-\x7f]')) AS wide
    FROM names AS a JOIN names AS b ON a.name < b.name
    WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 8
)
SELECT name_a, name_b,
       levenshtein(translate(name_a, array_to_string(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   translate(name_b, array_to_string(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
FROM candidates WHERE distance <= 2
