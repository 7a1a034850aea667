-- uses: stg_bus_stops, stg_bus_routes, stg_bus_services
SELECT service_no, direction, stop_sequence, bus_stop_code, stop_name, road_name, distance_km,
       stg_bus_routes.operator, category, COLUMNS('^.m_peak_freq')
FROM stg_bus_routes
LEFT JOIN stg_bus_stops USING (bus_stop_code)
LEFT JOIN stg_bus_services USING (service_no, direction)
