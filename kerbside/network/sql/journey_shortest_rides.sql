-- uses: stg_bus_routes
WITH wanted AS (
    SELECT DISTINCT from_stop, to_stop FROM journey_requests WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL
), one AS (
    SELECT a.bus_stop_code AS x, b.bus_stop_code AS y, 1 AS n, min(b.distance_km - a.distance_km) AS km
    FROM stg_bus_routes a
    JOIN stg_bus_routes b USING (service_no, direction)
    WHERE a.stop_sequence < b.stop_sequence AND a.distance_km <= b.distance_km
    GROUP BY x, y
), up_to_two AS (
    SELECT code AS x, code AS y, 0 AS n, 0 AS km FROM (SELECT DISTINCT unnest([from_stop, to_stop]) AS code FROM wanted)
    UNION ALL FROM one
    UNION ALL SELECT a.x, b.y, 2, min(a.km + b.km) FROM one a JOIN one b ON a.y = b.x GROUP BY a.x, b.y
), best AS (
    SELECT from_stop, to_stop, min({'n': a.n + b.n, 'km': a.km + b.km}) AS journey
    FROM wanted
    JOIN up_to_two a ON a.x = from_stop
    JOIN up_to_two b ON b.x = a.y AND b.y = to_stop
    GROUP BY ALL
)
SELECT from_stop, to_stop, journey.n AS n_rides, journey.km::decimal(9, 3) AS ride_km
FROM wanted
LEFT JOIN best USING (from_stop, to_stop)
