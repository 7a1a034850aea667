-- uses: fct_headways
WITH observed AS (
    SELECT service_no, direction, period, count(*) AS n_headways,
           [round(q, 6) FOR q IN quantile_cont(headway_minutes::double, [0.1, 0.5, 0.9])] AS points
    FROM fct_headways
    JOIN (SELECT bus_stop_code, service_no, min(direction) AS direction FROM stg_bus_routes GROUP BY ALL)
        USING (bus_stop_code, service_no)
    WHERE is_weekday AND direction IS NOT NULL
    GROUP BY service_no, direction, period
), ranges AS (
    SELECT service_no, direction, unnest(['AM peak', 'AM off-peak', 'PM peak', 'PM off-peak']) AS period,
           unnest([[am_peak_freq_min, am_peak_freq_max], [am_offpeak_freq_min, am_offpeak_freq_max],
                   [pm_peak_freq_min, pm_peak_freq_max], [pm_offpeak_freq_min, pm_offpeak_freq_max]]) AS bounds
    FROM stg_bus_services
), published AS (
    SELECT service_no, direction, period, min(list_min(bounds)) AS published_min, max(list_max(bounds)) AS published_max
    FROM ranges
    GROUP BY ALL
)
SELECT service_no, direction, period, n_headways, published_min, published_max,
       floor(points[1])::bigint AS observed_min, ceil(points[3])::bigint AS observed_max, points[2] AS median_minutes,
       CASE WHEN n_headways < 20 THEN 'too_few' WHEN published_max IS NULL THEN 'unpublished'
            WHEN points[2] BETWEEN published_min AND published_max THEN 'as_published'
            ELSE if(points[2] > published_max, 'less_frequent', 'more_frequent') END AS verdict
FROM observed
LEFT JOIN published USING (service_no, direction, period)
