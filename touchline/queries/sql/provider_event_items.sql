-- The first provider's event elements, with the log's type for those that have one.
-- uses: provider_items
SELECT *, CASE WHEN upper(texts['type']) = 'GOAL' THEN 'GOAL_SCORED'
               WHEN upper(texts['type']) = 'CARD' AND upper(texts['detail']) = 'YELLOW CARD' THEN 'YELLOW_CARD'
               WHEN upper(texts['type']) = 'CARD' AND upper(texts['detail']) = 'RED CARD' THEN 'RED_CARD'
               WHEN upper(texts['type']) IN ('SUBST', 'SUBSTITUTION') AND texts['detail'] IS NULL THEN 'SUBSTITUTION'
          END AS event_type
FROM provider_items WHERE source_name = 'api_football' AND doc_kind = 'events'
