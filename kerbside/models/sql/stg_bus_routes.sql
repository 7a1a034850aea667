-- uses: network_records
SELECT r.ServiceNo AS service_no,
       try_cast(regexp_extract(r.Direction, '^[+-]?\d+$') AS int) AS direction,
       try_cast(regexp_extract(r.StopSequence, '^[+-]?\d+$') AS int) AS stop_sequence,
       r.BusStopCode AS bus_stop_code, r.Operator AS operator,
       try_cast(regexp_extract(r.Distance, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS decimal(9, 3)) AS distance_km,
       nullif(r.WD_FirstBus, '-') AS weekday_first_bus, nullif(r.WD_LastBus, '-') AS weekday_last_bus,
       loaded_at
FROM (SELECT *, try_cast(record AS map(varchar, varchar)) AS r FROM network_records WHERE dataset = 'BusRoutes')
