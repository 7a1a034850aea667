-- uses: dim_routes
SELECT commuter_id, trip, route, leg, l.service_no, l.direction,
       board_stop, up.stop_name AS board_stop_name, alight_stop, down.stop_name AS alight_stop_name,
       up.stop_sequence AS board_sequence, down.stop_sequence AS alight_sequence,
       alight_sequence - board_sequence AS n_stops, (down.distance_km - up.distance_km)::decimal(9, 3) AS ride_km,
       up.am_peak_freq_min, up.am_peak_freq_max
FROM itinerary_legs l
LEFT JOIN dim_routes up ON up.service_no = l.service_no AND up.direction = l.direction AND up.bus_stop_code = board_stop
LEFT JOIN dim_routes down
    ON down.service_no = l.service_no AND down.direction = l.direction AND down.bus_stop_code = alight_stop
