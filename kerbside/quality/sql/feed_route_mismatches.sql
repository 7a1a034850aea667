-- uses: stg_arrivals, stg_bus_routes
WITH mentions AS (
    SELECT bus_stop_code, service_no, true AS in_feed FROM stg_arrivals
    UNION ALL SELECT bus_stop_code, service_no, false FROM stg_bus_routes
)
SELECT bus_stop_code, service_no, if(bool_or(in_feed), 'not_on_route', 'never_predicted') AS problem,
       count(*) FILTER (in_feed) AS n_predictions, n_polls
FROM mentions
JOIN (SELECT bus_stop_code, count(*) AS n_polls FROM raw_arrivals GROUP BY ALL) USING (bus_stop_code)
WHERE service_no IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT in_feed) = 1
