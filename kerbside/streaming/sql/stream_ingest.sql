-- uses: screened_responses
SELECT bus_stop_code, polled_at, collector_id, response_id, sha256(body) AS payload_sha256,
       landed_at > polled_at + INTERVAL 7 MINUTE AS is_late
FROM screened_responses
WHERE is_fetched AND has_services
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, polled_at ORDER BY landed_at, response_id) = 1
