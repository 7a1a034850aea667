-- uses: network_records
SELECT r.BusStopCode AS bus_stop_code, r.Description AS stop_name, r.RoadName AS road_name,
       try_cast(regexp_extract(r.Latitude, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS double) AS latitude,
       try_cast(regexp_extract(r.Longitude, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS double) AS longitude,
       loaded_at
FROM (SELECT *, try_cast(record AS map(varchar, varchar)) AS r FROM network_records WHERE dataset = 'BusStops')
