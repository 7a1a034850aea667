-- uses: session_headways
SELECT bus_stop_code, service_no, session_no, arrived_at, headway_minutes, period, scheduled_max_minutes,
       (headway_minutes - scheduled_max_minutes)::decimal(12, 1) AS excess_minutes
FROM session_headways
WHERE excess_minutes > 0
