-- uses: provider_match_items
SELECT source_name, first_code, second_code, status, count(*) AS item_count FROM provider_match_items GROUP BY ALL
