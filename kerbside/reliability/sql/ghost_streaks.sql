-- uses: fct_bus_calls
WITH ordered AS (
    SELECT *, count(*) FILTER (outcome <> 'vanished') OVER session AS others_so_far,
           lag(arrived_at) OVER session AS came_before, lead(arrived_at) OVER session AS came_after
    FROM fct_bus_calls
    WHERE service_no IS NOT NULL
    WINDOW session AS (PARTITION BY bus_stop_code, service_no, session_no ORDER BY bus_index)
)
SELECT bus_stop_code, service_no, session_no, min(bus_index) AS first_bus_index, max(bus_index) AS last_bus_index,
       count(*) AS n_ghosts, min(last_eta) AS first_due_at,
       (round((epoch_us(max(came_after)) - epoch_us(max(came_before))) / 6e6) / 10)::decimal(12, 1) AS hole_minutes
FROM ordered
WHERE outcome = 'vanished'
GROUP BY bus_stop_code, service_no, session_no, others_so_far
