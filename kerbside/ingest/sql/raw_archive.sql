SELECT make_timestamp(epoch_us(polled_at))::date AS poll_date, count(*) AS n_rows,
       count(DISTINCT bus_stop_code) AS n_stops,
       count(DISTINCT (collector_id, polled_at)) AS n_snapshots, sum(strlen(payload))::bigint AS payload_bytes,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM raw_arrivals
GROUP BY ALL
