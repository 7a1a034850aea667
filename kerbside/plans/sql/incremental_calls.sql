-- uses: fct_bus_calls, loaded_arrivals
WITH rebuilt AS (
    WITH raw_arrivals AS (FROM loaded_arrivals) FROM (${fct_bus_calls})
), differences AS (
    SELECT *, false AS is_after FROM (FROM fct_bus_calls EXCEPT FROM rebuilt)
    UNION ALL
    SELECT *, true FROM (FROM rebuilt EXCEPT FROM fct_bus_calls)
)
SELECT bus_stop_code, service_no, session_no, bus_index,
       if(count(*) = 2, 'updated', if(bool_or(is_after), 'inserted', 'deleted')) AS change_type,
       max(outcome) FILTER (NOT is_after) AS old_outcome, max(outcome) FILTER (is_after) AS outcome,
       max(n_sightings) FILTER (is_after) AS n_sightings, max(arrived_at) FILTER (is_after) AS arrived_at
FROM differences
GROUP BY ALL
