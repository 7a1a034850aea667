-- uses: request_polls, direct_services, fct_bus_calls
WITH shown AS (
    SELECT request_id, a.service_no, estimated_arrival
    FROM request_polls r
    JOIN direct_services d USING (from_stop, to_stop)
    JOIN stg_arrivals a ON a.bus_stop_code = from_stop AND a.polled_at = r.polled_at AND a.service_no = d.service_no
    WHERE estimated_arrival >= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY estimated_arrival, a.service_no) = 1
)
SELECT request_id, polled_at, shown.service_no,
       (round((epoch_us(estimated_arrival) - epoch_us(requested_at)) / 6e6) / 10)::decimal(12, 1)
           AS promised_wait_minutes,
       (round(min(epoch_us(arrived_at) - epoch_us(requested_at)) / 6e6) / 10)::decimal(12, 1) AS actual_wait_minutes
FROM request_polls
LEFT JOIN shown USING (request_id)
LEFT JOIN fct_bus_calls c ON c.bus_stop_code = from_stop AND c.service_no = shown.service_no
    AND arrived_at BETWEEN requested_at AND requested_at + INTERVAL 60 MINUTE
GROUP BY ALL
