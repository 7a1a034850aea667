-- uses: fct_headways
SELECT bus_stop_code, service_no, period, count(*) AS n_headways, avg(h) AS mean_headway_minutes,
       stddev_pop(h) / nullif(avg(h), 0) AS headway_cv, sum(h * h) / nullif(2 * sum(h), 0) AS expected_wait_minutes,
       expected_wait_minutes - any_value(scheduled_max_minutes) / 2 AS excess_wait_minutes
FROM (SELECT *, headway_minutes::double AS h FROM fct_headways WHERE service_no IS NOT NULL)
GROUP BY bus_stop_code, service_no, period
