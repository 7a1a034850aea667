-- uses: duplicate_keys, null_counts, unaccepted_values, orphan_route_stops, invalid_commute_legs
WITH results(model, check_name, severity, failures) AS (
    SELECT model, 'unique', 'error', count(key_text)
    FROM unnest(['stg_arrivals', 'stg_bus_stops', 'stg_bus_routes', 'stg_bus_services', 'dim_stops', 'int_bus_polls',
                 'int_bus_observations']) AS checked(model)
    LEFT JOIN duplicate_keys USING (model)
    GROUP BY model
    UNION ALL
    SELECT model, 'accepted_values:' || column_name, 'error', count(value_text)
    FROM (VALUES ('stg_arrivals', 'slot'), ('commute_legs', 'trip'), ('commute_legs', 'route'))
        AS checked(model, column_name)
    LEFT JOIN unaccepted_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL SELECT model, 'not_null:' || column_name, 'error', n_null FROM null_counts
    UNION ALL SELECT 'stg_bus_routes', 'relationships:bus_stop_code', 'warn', count(*) FROM orphan_route_stops
    UNION ALL SELECT 'commute_legs', 'valid_legs', 'error', count(*) FROM invalid_commute_legs
)
SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status FROM results
