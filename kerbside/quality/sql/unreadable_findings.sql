-- uses: typed_buses, network_records
WITH bus_values AS (
    SELECT id, bus, unnest(['EstimatedArrival', 'Monitored', 'VisitNumber', 'Latitude', 'Longitude']) AS field,
           unnest([estimated_arrival IS NULL, monitored IS NULL, visit_number IS NULL, latitude IS NULL,
               longitude IS NULL]) AS is_lost
    FROM typed_buses
), patterns(dataset, field, pattern) AS (
    SELECT 'BusStops', unnest(['Latitude', 'Longitude']), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    UNION ALL SELECT 'BusRoutes', 'Distance', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    UNION ALL SELECT 'BusRoutes', unnest(['Direction', 'StopSequence']), '[+-]?\d+'
    UNION ALL SELECT 'BusServices', 'Direction', '[+-]?\d+'
    UNION ALL SELECT 'BusServices', unnest(['AM_Peak_Freq', 'AM_Offpeak_Freq', 'PM_Peak_Freq', 'PM_Offpeak_Freq']),
                     '(\+?\d+)?(-(\+?\d+)?(-.*)?)?'
), findings(source, field, value_text, payload) AS (
    SELECT 'arrivals', field, bus ->> field, payload
    FROM bus_values
    JOIN raw_arrivals USING (id)
    WHERE is_lost AND (bus ->> field) <> ''
    UNION ALL
    SELECT dataset, field, record ->> field AS found, record::varchar
    FROM network_records
    JOIN patterns USING (dataset)
    WHERE found <> '' AND NOT regexp_full_match(found, pattern)
    UNION ALL
    SELECT dataset, 'payload', NULL, payload
    FROM (SELECT 'arrivals' AS dataset, payload FROM raw_arrivals
          UNION ALL SELECT dataset, payload FROM raw_reference SEMI JOIN patterns USING (dataset))
    WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) IS DISTINCT FROM 'OBJECT'
)
FROM findings
