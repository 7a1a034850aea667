-- uses: consecutive_legs, first_visit_rides
SELECT commuter_id, trip, route, leg, a.service_no AS from_service, b.service_no AS to_service,
       a.to_stop AS transfer_stop,
       min(a.n_stops + b.n_stops) AS n_stops,
       bool_or((first_leg.alight_stop = a.to_stop AND second_leg.board_stop = a.to_stop) IS TRUE) AS is_planned
FROM consecutive_legs
JOIN first_visit_rides a
    ON a.service_no = first_leg.service_no AND a.direction = first_leg.direction AND a.from_stop = first_leg.board_stop
JOIN first_visit_rides b
    ON b.service_no = second_leg.service_no AND b.direction = second_leg.direction
        AND b.to_stop = second_leg.alight_stop
    AND b.from_stop = a.to_stop
GROUP BY ALL
