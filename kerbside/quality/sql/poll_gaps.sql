WITH gaps AS (
    SELECT *, epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY collector_id ORDER BY polled_at) AS us
    FROM (SELECT DISTINCT collector_id, polled_at FROM raw_arrivals)
)
SELECT collector_id, count(*) AS n_snapshots, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       avg((us <= 330000000)::int) AS on_time_share, (round(max(us) / 6e6) / 10)::decimal(12, 1) AS longest_gap_minutes
FROM gaps
GROUP BY ALL
