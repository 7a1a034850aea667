-- uses: stg_bus_routes
WITH visits AS (
    SELECT service_no, direction, bus_stop_code, min(stop_sequence) AS place
    FROM stg_bus_routes
    WHERE bus_stop_code IS NOT NULL
    GROUP BY ALL
)
SELECT a.bus_stop_code AS from_stop, b.bus_stop_code AS to_stop, service_no, direction, b.place - a.place AS n_stops
FROM visits a
JOIN visits b USING (service_no, direction)
WHERE n_stops > 0
