-- uses: int_bus_observations
SELECT call_id, bus_stop_code, service_no, session_no, bus_index,
       min(polled_at) OVER bus AS first_seen_at, polled_at AS last_seen_at, count(*) OVER bus AS n_sightings,
       eta AS last_eta, is_monitored AS last_was_gps, minutes_away AS last_minutes_away,
       next_poll_in_session AS next_poll_after_last,
       CASE epoch_us(eta) - epoch_us(next_poll_in_session) <= 60000000
           WHEN true THEN 'arrived' WHEN false THEN 'vanished' ELSE 'unknown' END AS outcome,
       if(outcome = 'arrived', eta, NULL) AS arrived_at
FROM int_bus_observations
WINDOW bus AS (PARTITION BY bus_stop_code, service_no, session_no, bus_index)
QUALIFY polled_at = max(polled_at) OVER bus
