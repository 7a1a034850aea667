-- uses: stg_bus_stops, stg_bus_routes
WITH RECURSIVE links AS (
    SELECT DISTINCT a.bus_stop_code AS x, b.bus_stop_code AS y
    FROM stg_bus_routes a
    JOIN stg_bus_routes b USING (service_no)
    WHERE x <> y
), smallest(code, island_id) USING KEY (code) AS (
    SELECT DISTINCT bus_stop_code, bus_stop_code
    FROM (SELECT bus_stop_code FROM stg_bus_stops UNION ALL SELECT bus_stop_code FROM stg_bus_routes)
    WHERE bus_stop_code IS NOT NULL
    UNION ALL
    SELECT y, min(news.island_id)
    FROM smallest news
    JOIN links ON x = news.code
    JOIN recurring.smallest known ON known.code = y AND news.island_id < known.island_id
    GROUP BY y
), sizes AS (
    SELECT island_id, count(DISTINCT code) AS island_stops, count(DISTINCT service_no) AS island_services
    FROM smallest
    LEFT JOIN stg_bus_routes ON bus_stop_code = code
    GROUP BY ALL
)
SELECT code AS bus_stop_code, sizes.* FROM smallest JOIN sizes USING (island_id)
