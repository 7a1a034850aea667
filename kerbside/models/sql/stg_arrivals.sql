-- uses: typed_buses
SELECT polled_at, bus_stop_code, service_no, slot, operator, estimated_arrival,
       (round((epoch_us(estimated_arrival) - epoch_us(polled_at)) / 6e6) / 10)::decimal(12, 1) AS minutes_away,
       monitored = 1 AS is_monitored,
       CASE WHEN (bus ->> 'Latitude') <> '0.0' THEN latitude END AS latitude,
       CASE WHEN (bus ->> 'Longitude') <> '0.0' THEN longitude END AS longitude,
       nullif(bus ->> 'Load', '') AS crowd_level,
       nullif(bus ->> 'Type', '') AS bus_type,
       (bus ->> 'Feature') = 'WAB' AS is_wheelchair_ok,
       nullif(bus ->> 'OriginCode', '') AS origin_code,
       nullif(bus ->> 'DestinationCode', '') AS destination_code,
       visit_number
FROM typed_buses
WHERE estimated_arrival IS NOT NULL
