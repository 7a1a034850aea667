-- uses: fct_predictions, fct_headways, dim_stops, commute_legs
SELECT 'stg_arrivals' AS model, 'staging' AS layer, 'table' AS "materialized", count(*) AS n_rows FROM stg_arrivals
UNION ALL SELECT 'stg_bus_stops', 'staging', 'view', count(*) FROM stg_bus_stops
UNION ALL SELECT 'stg_bus_routes', 'staging', 'view', count(*) FROM stg_bus_routes
UNION ALL SELECT 'stg_bus_services', 'staging', 'view', count(*) FROM stg_bus_services
UNION ALL SELECT 'int_bus_polls', 'intermediate', 'view', count(*) FROM int_bus_polls
UNION ALL SELECT 'int_bus_observations', 'intermediate', 'table', count(*) FROM int_bus_observations
UNION ALL SELECT 'fct_bus_calls', 'marts', 'table', count(*) FROM fct_bus_calls
UNION ALL SELECT 'fct_predictions', 'marts', 'table', count(*) FROM fct_predictions
UNION ALL SELECT 'fct_headways', 'marts', 'table', count(*) FROM fct_headways
UNION ALL SELECT 'dim_stops', 'marts', 'table', count(*) FROM dim_stops
UNION ALL SELECT 'dim_routes', 'marts', 'table', count(*) FROM dim_routes
UNION ALL SELECT 'commute_legs', 'marts', 'table', count(*) FROM commute_legs
