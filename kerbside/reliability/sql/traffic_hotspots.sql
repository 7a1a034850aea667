-- uses: int_bus_observations
WITH fixes AS (
    FROM stg_arrivals
    QUALIFY count(*) OVER (PARTITION BY polled_at, bus_stop_code, service_no, slot) = 1
        AND is_monitored AND latitude <> 0 AND longitude <> 0
), moves AS (
    SELECT polled_at, latitude, longitude, epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER bus AS us,
           lag(latitude) OVER bus AS lat, lag(longitude) OVER bus AS lon,
           2 * 6371 * asin(sqrt(sin(radians(latitude - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2)) AS km
    FROM int_bus_observations
    LEFT JOIN fixes USING (polled_at, bus_stop_code, service_no, slot)
    WINDOW bus AS (PARTITION BY call_id ORDER BY polled_at)
)
SELECT try_cast(floor(latitude * 100) AS int) AS cell_lat, try_cast(floor(longitude * 100) AS int) AS cell_lon,
       hour(make_timestamp(epoch_us(polled_at)) + INTERVAL 8 HOUR)::int AS local_hour,
       count(*) AS n_moves, sum(km) / (sum(us) / 3.6e9) AS speed_kmh
FROM moves
WHERE km IS NOT NULL AND us <= 420000000
GROUP BY ALL
