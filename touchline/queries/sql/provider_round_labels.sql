-- uses: provider_match_items, white_space
SELECT round_label,
       if(round_label ILIKE '%group%', 'GROUP_STAGE', replace(upper(round_label), ' ', '_')) AS stage,
       CASE WHEN round_label ILIKE '%group%'
            THEN nullif(trim(replace(split_part(round_label, '-', 1), 'Group', ''), (FROM white_space)), '')
       END AS group_id,
       item_count
FROM (
    SELECT texts['league.round'] AS round_label, count(*) AS item_count
    FROM provider_match_items WHERE source_name = 'api_football' GROUP BY ALL
)
