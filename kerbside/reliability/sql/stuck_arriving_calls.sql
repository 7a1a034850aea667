-- uses: fct_predictions
SELECT call_id, bus_stop_code, service_no, min(polled_at) AS near_from, max(polled_at) AS near_until,
       (round((epoch_us(near_until) - epoch_us(near_from)) / 6e6) / 10)::decimal(12, 1) AS stuck_minutes,
       count(*) AS n_near, outcome
FROM fct_predictions
WHERE minutes_away < 3
GROUP BY call_id, bus_stop_code, service_no, outcome
HAVING near_until >= near_from + INTERVAL 5 MINUTE
