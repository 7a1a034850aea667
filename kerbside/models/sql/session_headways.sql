-- uses: fct_bus_calls, stg_bus_routes, stg_bus_services
WITH gaps AS (
    SELECT bus_stop_code, service_no, session_no, bus_index, arrived_at,
           make_timestamp(epoch_us(arrived_at) + 28800000000) AS arrived_at_sgt,
           lag(arrived_at) OVER session AS previous_arrived_at
    FROM fct_bus_calls
    WHERE arrived_at IS NOT NULL
    WINDOW session AS (PARTITION BY bus_stop_code, service_no, session_no ORDER BY arrived_at, bus_index)
    QUALIFY previous_arrived_at IS NOT NULL
), periods(position, name, starts, ends) AS (
    VALUES (1, 'AM peak', time '06:30', time '08:30'), (2, 'AM off-peak', time '08:31', time '16:59'),
           (3, 'PM peak', time '17:00', time '19:00')
), timetables AS (
    SELECT bus_stop_code, service_no,
           [max(am_peak_freq_max), max(am_offpeak_freq_max), max(pm_peak_freq_max), max(pm_offpeak_freq_max)] AS longest
    FROM (SELECT bus_stop_code, service_no, min(direction) AS direction FROM stg_bus_routes GROUP BY ALL)
    JOIN stg_bus_services USING (service_no, direction)
    GROUP BY ALL
)
SELECT gaps.*,
       (round((epoch_us(arrived_at) - epoch_us(previous_arrived_at)) / 6e6) / 10)::decimal(12, 1) AS headway_minutes,
       isodow(arrived_at_sgt) <= 5 AS is_weekday, coalesce(name, 'PM off-peak') AS period,
       longest[coalesce(position, 4)] AS scheduled_max_minutes
FROM gaps
LEFT JOIN periods ON arrived_at_sgt::time BETWEEN starts AND ends
LEFT JOIN timetables USING (bus_stop_code, service_no)
