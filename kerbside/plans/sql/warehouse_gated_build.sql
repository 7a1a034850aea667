-- uses: warehouse_run, quality_report
WITH RECURSIVE needs(model, needed) AS (
    SELECT 'int_bus_polls', 'stg_arrivals'
    UNION ALL SELECT 'int_bus_observations', 'int_bus_polls'
    UNION ALL SELECT 'fct_bus_calls', 'int_bus_observations'
    UNION ALL SELECT 'fct_predictions', 'fct_bus_calls'
    UNION ALL SELECT 'fct_headways', unnest(['fct_bus_calls', 'dim_routes'])
    UNION ALL SELECT 'dim_routes', unnest(['stg_bus_stops', 'stg_bus_routes', 'stg_bus_services'])
    UNION ALL SELECT 'dim_stops', unnest(['stg_bus_stops', 'stg_bus_routes', 'stg_arrivals'])
    UNION ALL SELECT 'commute_legs', 'dim_routes'
), blocked(model) AS (
    SELECT model FROM needs WHERE needed IN (SELECT model FROM quality_report WHERE status = 'fail')
    UNION
    SELECT needs.model FROM needs JOIN blocked ON needed = blocked.model
), built AS (
    SELECT model, n_rows, (SELECT count(*) FROM quality_report q WHERE q.model = w.model AND status = 'fail')
        AS n_failed_checks
    FROM warehouse_run w
    ANTI JOIN blocked USING (model)
)
SELECT model, CASE n_failed_checks > 0 WHEN true THEN 'failed' WHEN false THEN 'passed' ELSE 'skipped' END AS status,
       built.n_rows, n_failed_checks
FROM warehouse_run
LEFT JOIN built USING (model)
