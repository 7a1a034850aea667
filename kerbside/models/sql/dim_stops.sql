-- uses: stg_bus_stops, stg_bus_routes, stg_arrivals
SELECT s.* EXCLUDE (loaded_at),
       (SELECT count(DISTINCT service_no) FROM stg_bus_routes r WHERE r.bus_stop_code = s.bus_stop_code) AS n_services,
       EXISTS (FROM stg_arrivals a
               WHERE a.bus_stop_code = s.bus_stop_code
                 AND epoch_us(a.polled_at) > (SELECT epoch_us(max(polled_at)) - 86400000000 FROM raw_arrivals))
                     AS is_tracked
FROM stg_bus_stops s
