-- uses: typed_buses
SELECT r.collector_id, r.bus_stop_code, r.polled_at, count(estimated_arrival) AS shown,
       count(estimated_arrival) FILTER (monitored = 1) AS live
FROM raw_arrivals r
LEFT JOIN typed_buses USING (id)
GROUP BY id, r.collector_id, r.bus_stop_code, r.polled_at
