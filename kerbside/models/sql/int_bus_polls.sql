-- uses: stg_arrivals
SELECT bus_stop_code, service_no, polled_at,
       max(if(slot = 1, estimated_arrival, NULL)) AS eta_1,
       max(if(slot = 2, estimated_arrival, NULL)) AS eta_2,
       max(if(slot = 3, estimated_arrival, NULL)) AS eta_3,
       max(if(slot = 1, is_monitored, NULL)) AS gps_1,
       max(if(slot = 2, is_monitored, NULL)) AS gps_2,
       max(if(slot = 3, is_monitored, NULL)) AS gps_3,
       lag(polled_at) OVER series AS prev_polled_at, lead(polled_at) OVER series AS next_polled_at,
       lag(eta_1) OVER series AS prev_eta_1, lag(eta_2) OVER series AS prev_eta_2, lag(eta_3) OVER series AS prev_eta_3
FROM stg_arrivals
GROUP BY bus_stop_code, service_no, polled_at
WINDOW series AS (PARTITION BY bus_stop_code, service_no ORDER BY polled_at)
