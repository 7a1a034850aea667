WITH aged AS (
    SELECT *, max(epoch_us(polled_at)) OVER () - epoch_us(polled_at) AS age FROM raw_arrivals
)
SELECT collector_id, bus_stop_code, max(polled_at) AS last_polled_at,
       (round(min(age) / 6e6) / 10)::decimal(12, 1) AS age_minutes,
       count(*) FILTER (age < 7200000000) AS n_polls, n_polls / 24 AS volume_share,
       CASE WHEN age_minutes IS NULL THEN 'never_polled' WHEN age_minutes > 15 THEN 'stale'
            WHEN volume_share < 0.9 THEN 'low_volume' ELSE 'ok' END AS status
FROM (SELECT DISTINCT collector_id, bus_stop_code FROM watched_stops)
LEFT JOIN aged USING (collector_id, bus_stop_code)
GROUP BY collector_id, bus_stop_code
