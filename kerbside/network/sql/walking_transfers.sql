-- uses: stg_bus_stops, stg_bus_routes
WITH located AS (
    SELECT bus_stop_code, radians(latitude) AS lat, radians(longitude) AS lon, coalesce(services, []) AS services
    FROM stg_bus_stops
    LEFT JOIN (SELECT bus_stop_code, list_distinct(list(service_no)) AS services FROM stg_bus_routes GROUP BY ALL)
        USING (bus_stop_code)
    WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY bus_stop_code ORDER BY latitude, longitude) = 1
)
SELECT a.bus_stop_code AS from_stop, b.bus_stop_code AS to_stop,
       2 * 6371000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS walk_metres,
       len(b.services) - len(list_intersect(a.services, b.services)) AS n_new_services
FROM located a
JOIN located b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
WHERE from_stop <> to_stop AND walk_metres <= 150
