-- uses: fct_predictions
SELECT service_no, outcome,
       (dense_rank() OVER (PARTITION BY service_no, outcome ORDER BY sha256(call_id)))::int AS sample_rank,
       call_id, polled_at, slot, predicted_arrival, error_minutes
FROM fct_predictions
QUALIFY sample_rank <= 3
