-- uses: fct_bus_calls, stg_bus_routes
WITH clocks AS (
    SELECT bus_stop_code, service_no,
           [CASE WHEN regexp_full_match(t, '([01]\d|2[0-3])[0-5]\d')
                 THEN try_cast(t[1:2] AS int) * 60 + try_cast(t[3:4] AS int) + if(t < '0400', 1440, 0) END
            FOR t IN [weekday_first_bus, weekday_last_bus]] AS span
    FROM stg_bus_routes
), dated AS (
    SELECT *, (make_timestamp(epoch_us(last_eta)) + INTERVAL 4 HOUR)::date AS service_date,
           to_timestamp(epoch(service_date) + (opens - 480) * 60) AS scheduled_first_at,
           to_timestamp(epoch(service_date) + (closes - 480) * 60) AS scheduled_last_at
    FROM fct_bus_calls
    LEFT JOIN (SELECT bus_stop_code, service_no, min(span[1]) AS opens, max(span[2]) AS closes FROM clocks GROUP BY ALL)
        USING (bus_stop_code, service_no)
)
SELECT bus_stop_code, service_no, service_date, count(*) AS n_calls,
       min(last_eta) AS first_due_at, max(last_eta) AS last_due_at, scheduled_first_at, scheduled_last_at,
       count(*) FILTER (last_eta < scheduled_first_at OR last_eta > scheduled_last_at) AS n_outside
FROM dated
WHERE service_no IS NOT NULL AND outcome <> 'vanished' AND isodow(service_date) <= 5
GROUP BY ALL
