-- uses: fct_headways
WITH windows AS (
    SELECT bus_stop_code, service_no, arrived_at AS window_end,
           (sum(greatest(headway_minutes - scheduled_max_minutes, 0)) OVER last_hour)::decimal(12, 1) AS excess_minutes,
           count(*) OVER last_hour AS n_headways
    FROM fct_headways
    WHERE scheduled_max_minutes IS NOT NULL
    WINDOW last_hour AS (PARTITION BY bus_stop_code,
        service_no ORDER BY epoch_us(arrived_at) RANGE 3599999999 PRECEDING)
)
FROM windows
WHERE excess_minutes > 0
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, service_no ORDER BY excess_minutes DESC, window_end) = 1
