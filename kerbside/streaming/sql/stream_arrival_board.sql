-- uses: int_bus_polls
SELECT bus_stop_code, service_no, polled_at, eta_1, eta_2, eta_3
FROM int_bus_polls
JOIN (SELECT bus_stop_code, max(polled_at) AS polled_at FROM raw_arrivals GROUP BY ALL) USING (bus_stop_code, polled_at)
WHERE service_no IS NOT NULL
