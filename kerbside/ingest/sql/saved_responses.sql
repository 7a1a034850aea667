-- uses: screened_responses
FROM screened_responses
ANTI JOIN (FROM screened_responses WHERE is_fetched AND NOT has_services) USING (collector_id, polled_at)
ANTI JOIN raw_arrivals USING (bus_stop_code, polled_at)
WHERE is_fetched
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, polled_at ORDER BY landed_at, response_id) = 1
