-- uses: bunched_headways
SELECT bus_stop_code, service_no, session_no, arrived_at, headway_minutes, next_headway_minutes,
       next_scheduled_minutes AS scheduled_max_minutes
FROM bunched_headways
