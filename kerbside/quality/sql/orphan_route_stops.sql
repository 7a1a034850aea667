-- uses: stg_bus_routes, stg_bus_stops
SELECT service_no, direction, stop_sequence, bus_stop_code
FROM stg_bus_routes
ANTI JOIN stg_bus_stops USING (bus_stop_code)
WHERE bus_stop_code IS NOT NULL
