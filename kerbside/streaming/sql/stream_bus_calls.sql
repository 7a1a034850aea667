-- uses: fct_bus_calls
SELECT * EXCLUDE (call_id, last_was_gps, last_minutes_away, next_poll_after_last) FROM fct_bus_calls
