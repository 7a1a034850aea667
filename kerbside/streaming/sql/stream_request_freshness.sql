-- uses: request_polls, counted_responses
SELECT request_id, r.polled_at, (epoch_us(requested_at) - epoch_us(r.polled_at)) / 1e6 AS age_seconds,
       max(shown) AS n_predictions
FROM request_polls r
LEFT JOIN counted_responses c ON c.bus_stop_code = from_stop AND c.polled_at = r.polled_at
GROUP BY ALL
