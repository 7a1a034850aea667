-- uses: fct_predictions
SELECT horizon, count(*) AS n_scored,
       quantile_cont(error_minutes::double, 0.1) AS p10_minutes,
       quantile_cont(error_minutes::double, 0.5) AS median_minutes,
       quantile_cont(error_minutes::double, 0.9) AS p90_minutes
FROM fct_predictions
WHERE error_minutes IS NOT NULL
GROUP BY ALL
