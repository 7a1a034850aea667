-- uses: stg_bus_stops, stg_bus_routes, stg_bus_services
WITH typed(dataset, record_key, loaded_at, lacks_stop, content) AS (
    SELECT 'BusStops', bus_stop_code, loaded_at, bus_stop_code IS NULL, to_json(r) FROM stg_bus_stops r
    UNION ALL
    SELECT 'BusRoutes', format('{}|{}|{}', service_no, direction, stop_sequence), loaded_at, bus_stop_code IS NULL,
           to_json(r)
    FROM stg_bus_routes r
    UNION ALL
    SELECT 'BusServices', format('{}|{}', service_no, direction), loaded_at, false, to_json(r) FROM stg_bus_services r
)
SELECT * REPLACE (json_merge_patch(content, '{"loaded_at": null}')::varchar AS content) FROM typed
