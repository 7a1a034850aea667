-- uses: stg_bus_stops
SELECT search_id, bus_stop_code, stop_name, road_name
FROM stop_searches
JOIN stg_bus_stops ON contains(lower(stop_name), lower(search_text)) OR contains(lower(road_name), lower(search_text))
WHERE search_text <> ''
