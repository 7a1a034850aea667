-- uses: stg_arrivals
WITH typed AS (
    SELECT *, coalesce((SELECT min(stop_type) FROM watched_stops w WHERE w.bus_stop_code = a.bus_stop_code), 'unknown')
        AS stop_type
    FROM stg_arrivals a
)
SELECT stop_type, bus_stop_code, slot, count(*) AS n_predictions, count(*) FILTER (is_monitored) AS n_live,
       avg(is_monitored::int) AS live_share
FROM typed
GROUP BY stop_type, ROLLUP (slot, bus_stop_code)
