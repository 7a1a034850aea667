-- uses: session_headways
SELECT *, lead(headway_minutes) OVER session AS next_headway_minutes,
       lead(scheduled_max_minutes) OVER session AS next_scheduled_minutes
FROM session_headways
WINDOW session AS (PARTITION BY bus_stop_code, service_no, session_no ORDER BY arrived_at, bus_index)
QUALIFY headway_minutes <= 2 AND next_headway_minutes > next_scheduled_minutes
