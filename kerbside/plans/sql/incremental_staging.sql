-- uses: stg_arrivals, appended_arrivals
WITH later AS (
    WITH raw_arrivals AS (FROM appended_arrivals) FROM (${stg_arrivals})
)
SELECT polled_at, bus_stop_code, service_no, slot, estimated_arrival, minutes_away, is_monitored, is_new
FROM (SELECT *, false AS is_new FROM stg_arrivals UNION ALL SELECT *, true FROM later)
