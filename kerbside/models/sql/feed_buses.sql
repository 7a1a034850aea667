WITH listed AS (
    SELECT id, collector_id, polled_at, bus_stop_code, unnest(json_extract(payload, '$.Services[*]')) AS service
    FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM raw_arrivals)
)
SELECT * EXCLUDE (service),
       service ->> 'ServiceNo' AS service_no,
       service ->> 'Operator' AS operator,
       unnest([1, 2, 3]) AS slot,
       unnest([json_extract(service, '$.NextBus'), json_extract(service, '$.NextBus2'),
               json_extract(service, '$.NextBus3')]) AS bus
FROM listed
