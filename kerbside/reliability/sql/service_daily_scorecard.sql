-- uses: fct_predictions, fct_headways
WITH events AS (
    SELECT service_no, last_seen_at AS happened_at, outcome FROM fct_bus_calls
    UNION ALL BY NAME
    SELECT service_no, polled_at AS happened_at, error_minutes FROM fct_predictions WHERE error_minutes IS NOT NULL
    UNION ALL BY NAME
    SELECT service_no, arrived_at AS happened_at, headway_minutes, scheduled_max_minutes FROM fct_headways
)
SELECT service_no, (make_timestamp(epoch_us(happened_at)) + INTERVAL 8 HOUR)::date AS local_date,
       count(outcome) AS n_calls, count(*) FILTER (outcome = 'arrived') AS n_arrived,
       count(*) FILTER (outcome = 'vanished') AS n_vanished,
       count(error_minutes) AS n_scored, avg(abs(error_minutes)) AS mean_abs_error_minutes,
       count(headway_minutes) AS n_headways, avg(headway_minutes) AS mean_headway_minutes,
       count(*) FILTER (headway_minutes > scheduled_max_minutes) AS n_over
FROM events
WHERE service_no IS NOT NULL
GROUP BY ALL
