-- uses: direct_services
WITH wanted AS (
    SELECT from_stop, to_stop FROM journey_requests WHERE from_stop <> to_stop
    EXCEPT SELECT from_stop, to_stop FROM direct_services
), choices AS (
    SELECT w.*, a.to_stop AS transfer_stop, a.service_no AS first_service, a.direction AS first_direction,
           b.service_no AS second_service, b.direction AS second_direction, a.n_stops + b.n_stops AS n_stops
    FROM wanted w
    JOIN first_visit_rides a ON a.from_stop = w.from_stop
    JOIN first_visit_rides b ON b.from_stop = a.to_stop AND b.to_stop = w.to_stop AND b.service_no <> a.service_no
)
SELECT *, count(*) OVER (PARTITION BY from_stop, to_stop) AS n_options
FROM choices
QUALIFY 1 = row_number() OVER (
    PARTITION BY from_stop, to_stop
    ORDER BY n_stops, transfer_stop, first_service, first_direction, second_service, second_direction
)
