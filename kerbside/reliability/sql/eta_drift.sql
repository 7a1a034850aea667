-- uses: fct_predictions
WITH revisions AS (
    SELECT call_id, outcome,
           epoch_us(predicted_arrival) - lag(epoch_us(predicted_arrival)) OVER (PARTITION BY call_id ORDER BY polled_at)
               AS us
    FROM fct_predictions
    QUALIFY us IS NOT NULL
)
SELECT call_id, outcome, count(*) AS n_revisions, count(*) FILTER (us > 60000000) AS n_setbacks,
       (round(sum(us) / 6e6) / 10)::decimal(12, 1) AS net_drift_minutes,
       (round(sum(abs(us)) / 6e6) / 10)::decimal(12, 1) AS total_drift_minutes,
       (round(max(us) / 6e6) / 10)::decimal(12, 1) AS worst_revision_minutes
FROM revisions
GROUP BY ALL
