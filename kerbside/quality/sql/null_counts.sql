-- uses: int_bus_observations, dim_stops, dim_routes
WITH counts(model, column_name, n_rows, n_filled) AS (
    SELECT 'stg_arrivals', 'polled_at', count(*), count(polled_at) FROM stg_arrivals
    UNION ALL SELECT 'stg_arrivals', 'bus_stop_code', count(*), count(bus_stop_code) FROM stg_arrivals
    UNION ALL SELECT 'stg_arrivals', 'service_no', count(*), count(service_no) FROM stg_arrivals
    UNION ALL SELECT 'stg_arrivals', 'estimated_arrival', count(*), count(estimated_arrival) FROM stg_arrivals
    UNION ALL SELECT 'stg_arrivals', 'is_monitored', count(*), count(is_monitored) FROM stg_arrivals
    UNION ALL SELECT 'stg_bus_stops', 'bus_stop_code', count(*), count(bus_stop_code) FROM stg_bus_stops
    UNION ALL SELECT 'stg_bus_routes', 'bus_stop_code', count(*), count(bus_stop_code) FROM stg_bus_routes
    UNION ALL SELECT 'dim_stops', 'bus_stop_code', count(*), count(bus_stop_code) FROM dim_stops
    UNION ALL SELECT 'int_bus_observations', 'call_id', count(*), count(call_id) FROM int_bus_observations
    UNION ALL SELECT 'dim_routes', 'service_no', count(*), count(service_no) FROM dim_routes
)
SELECT model, column_name, n_rows, n_rows - n_filled AS n_null FROM counts
