WITH checks AS (
    SELECT unnest(generate_series(ceil(epoch_us(min(polled_at)) / 3e8)::bigint, epoch_us(max(polled_at)) // 300000000 + 12))
               AS n
    FROM raw_arrivals
), judged AS (
    SELECT w.collector_id, w.bus_stop_code, n,
           CASE WHEN count(polled_at) = 0 THEN 'never_polled'
                WHEN round((n * 300000000 - epoch_us(max(polled_at))) / 6e6) > 150 THEN 'stale'
                WHEN count(*) FILTER (epoch_us(polled_at) > (n - 24) * 300000000) / 24 < 0.9 THEN 'low_volume'
           END AS status
    FROM (SELECT DISTINCT collector_id, bus_stop_code FROM watched_stops) w
    CROSS JOIN checks
    LEFT JOIN raw_arrivals r
        ON r.collector_id = w.collector_id AND r.bus_stop_code = w.bus_stop_code AND epoch_us(polled_at) <= n * 300000000
    GROUP BY w.collector_id, w.bus_stop_code, n
)
SELECT collector_id, bus_stop_code, to_timestamp(min(n) * 300) AS opened_at,
       if(max(n) < (SELECT max(n) FROM checks), to_timestamp((max(n) + 1) * 300), NULL) AS closed_at,
       status, count(*) AS n_checks
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY collector_id, bus_stop_code, status ORDER BY n) AS run
    FROM judged
    WHERE status IS NOT NULL
)
GROUP BY collector_id, bus_stop_code, status, run
