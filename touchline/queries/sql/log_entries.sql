-- Log rows with their payload, which is null unless it is a JSON object, and the priority of their source.
SELECT *,
       CASE WHEN json_type(try_cast(payload_json AS JSON)) = 'OBJECT' THEN try_cast(payload_json AS JSON) END
           AS payload,
       coalesce(list_position(['sample', 'api_football', 'football_data', 'openfootball', 'archive'], source_name), 6)
           AS priority
FROM event_log
