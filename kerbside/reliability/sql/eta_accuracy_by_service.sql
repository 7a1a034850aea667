-- uses: fct_predictions
SELECT service_no, is_monitored, horizon, count(*) AS n_scored,
       avg(error_minutes) AS mean_error_minutes, avg(abs(error_minutes)) AS mean_abs_error_minutes,
       avg((abs(error_minutes) <= 1)::int) AS within_1_min_share,
       quantile_cont(error_minutes::double, 0.9) AS p90_minutes
FROM fct_predictions
WHERE error_minutes IS NOT NULL
GROUP BY ALL
