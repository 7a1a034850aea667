-- uses: stg_bus_routes
WITH RECURSIVE rides AS (
    SELECT DISTINCT a.bus_stop_code AS from_stop, b.bus_stop_code AS to_stop
    FROM stg_bus_routes a
    JOIN stg_bus_routes b USING (service_no, direction)
    WHERE a.stop_sequence < b.stop_sequence AND to_stop IS NOT NULL
), levels(n_rides, frontier, seen) AS (
    (SELECT 0, [bus_stop_code], [bus_stop_code] FROM watched_stops
     GROUP BY bus_stop_code ORDER BY count(DISTINCT collector_id) DESC, bus_stop_code LIMIT 1)
    UNION ALL
    SELECT n_rides + 1, found, seen || found
    FROM levels, (
        SELECT list(DISTINCT to_stop) AS found FROM rides
        WHERE from_stop IN (SELECT unnest(frontier) FROM levels) AND to_stop NOT IN (SELECT unnest(seen) FROM levels)
    )
    WHERE found IS NOT NULL
)
SELECT unnest(frontier) AS bus_stop_code, n_rides FROM levels
