-- uses: fct_predictions, stg_bus_routes
WITH places AS (
    FROM stg_bus_routes
    WHERE direction IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_no, bus_stop_code ORDER BY direction, stop_sequence) = 1
)
SELECT service_no, bus_stop_code, direction, stop_sequence, count(*) AS n_scored,
       avg(error_minutes) AS mean_error_minutes, lag(bus_stop_code) OVER along AS previous_stop,
       mean_error_minutes - lag(mean_error_minutes) OVER along AS added_error_minutes
FROM fct_predictions
JOIN places USING (service_no, bus_stop_code)
WHERE error_minutes IS NOT NULL
GROUP BY service_no, bus_stop_code, direction, stop_sequence
WINDOW along AS (PARTITION BY service_no, direction ORDER BY stop_sequence, bus_stop_code)
