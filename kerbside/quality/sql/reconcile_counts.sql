-- uses: stg_arrivals
WITH counts AS (
    SELECT bus_stop_code, polled_at,
           (SELECT count(*) FROM feed_buses b WHERE b.id = r.id AND (bus ->> 'EstimatedArrival') <> '') AS n_in_payload,
           (SELECT count(*) FROM stg_arrivals a WHERE a.bus_stop_code = r.bus_stop_code AND a.polled_at = r.polled_at)
               AS n_staged
    FROM raw_arrivals r
)
SELECT *, n_in_payload = n_staged AS is_match FROM counts
