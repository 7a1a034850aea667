WITH gaps AS (
    SELECT bus_stop_code, lag(polled_at) OVER (PARTITION BY bus_stop_code ORDER BY polled_at) AS gap_start,
           polled_at AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS us
    FROM raw_arrivals
)
SELECT * EXCLUDE (us), (round(us / 6e6) / 10)::decimal(12, 1) AS gap_minutes,
       round(us / 3e8)::bigint - 1 AS missed_polls
FROM gaps
WHERE us > 420000000
