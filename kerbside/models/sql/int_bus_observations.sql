-- uses: queue_alignment
WITH slots AS (
    SELECT p.*, session_no, buses_gone, unnest([1, 2, 3]) AS slot,
           unnest([eta_1, eta_2, eta_3]) AS eta, unnest([gps_1, gps_2, gps_3]) AS is_monitored
    FROM int_bus_polls p
    JOIN queue_alignment a
        ON a.bus_stop_code = p.bus_stop_code AND a.service_no IS NOT DISTINCT FROM p.service_no
            AND a.polled_at = p.polled_at
)
SELECT bus_stop_code, service_no, session_no, buses_gone + slot AS bus_index,
       format('{}|{}|{}|{}', bus_stop_code, service_no, session_no, bus_index) AS call_id,
       polled_at, slot, eta, is_monitored,
       (round((epoch_us(eta) - epoch_us(polled_at)) / 6e6) / 10)::decimal(12, 1) AS minutes_away,
       if(epoch_us(next_polled_at) - epoch_us(polled_at) <= 420000000, next_polled_at, NULL) AS next_poll_in_session
FROM slots
WHERE eta IS NOT NULL
