-- uses: fct_headways
WITH operated AS (
    SELECT *, coalesce((SELECT min(operator) FROM stg_bus_services s WHERE s.service_no = h.service_no), 'unknown')
        AS operator
    FROM fct_headways h
)
SELECT operator, period, is_weekday, count(*) AS n_headways, count(DISTINCT service_no) AS n_services,
       avg(headway_minutes) AS mean_headway_minutes, avg((headway_minutes > scheduled_max_minutes)::int) AS over_share
FROM operated
GROUP BY CUBE (operator, period, is_weekday)
HAVING n_headways > 0
