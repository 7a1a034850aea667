-- uses: stg_bus_stops, stg_bus_routes
SELECT service_no, direction,
       (row_number() OVER (PARTITION BY service_no, direction ORDER BY stop_sequence, bus_stop_code))::int AS line_no,
       stop_sequence, bus_stop_code,
       coalesce((SELECT max(format('{} ({})', stop_name, road_name)) FROM stg_bus_stops s
                 WHERE s.bus_stop_code = r.bus_stop_code), '?') AS label
FROM stg_bus_routes r
WHERE service_no IS NOT NULL AND direction IN (1, 2)
