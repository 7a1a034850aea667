-- uses: fct_bus_calls
SELECT polled_at, bus_stop_code, service_no, call_id, slot, eta AS predicted_arrival, minutes_away, is_monitored,
       outcome, arrived_at, polled_at = last_seen_at AS is_ground_truth,
       if(is_ground_truth, NULL, round((epoch_us(arrived_at) - epoch_us(eta)) / 6e6) / 10)::decimal(12, 1)
           AS error_minutes,
       ['0-3 min', '3-6 min', '6-10 min', '10-15 min', '15+ min'][
           1 + len([bound FOR bound IN [3, 6, 10, 15] IF minutes_away >= bound])] AS horizon
FROM int_bus_observations
JOIN fct_bus_calls USING (call_id, bus_stop_code, service_no)
