-- uses: int_bus_observations, dim_stops, stg_bus_services
WITH model_keys(model, key_text) AS (
    SELECT 'stg_arrivals', format('{}|{}|{}|{}', epoch_us(polled_at), bus_stop_code, service_no, slot) FROM stg_arrivals
    UNION ALL SELECT 'stg_bus_stops', bus_stop_code FROM stg_bus_stops
    UNION ALL SELECT 'dim_stops', bus_stop_code FROM dim_stops
    UNION ALL SELECT 'stg_bus_routes', format('{}|{}|{}', service_no, direction, stop_sequence) FROM stg_bus_routes
    UNION ALL SELECT 'stg_bus_services', format('{}|{}', service_no, direction) FROM stg_bus_services
    UNION ALL SELECT 'int_bus_polls', format('{}|{}|{}', bus_stop_code, service_no, epoch_us(polled_at))
    FROM int_bus_polls
    UNION ALL SELECT 'int_bus_observations', format('{}|{}', call_id, epoch_us(polled_at)) FROM int_bus_observations
)
SELECT model, key_text, count(*) AS n_rows FROM model_keys WHERE key_text IS NOT NULL GROUP BY ALL HAVING n_rows > 1
