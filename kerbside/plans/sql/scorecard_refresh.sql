-- uses: service_daily_scorecard, loaded_arrivals, refreshed_network
WITH rebuilt AS (
    WITH raw_arrivals AS (FROM loaded_arrivals),
    raw_reference AS (FROM refreshed_network) FROM (${service_daily_scorecard})
)
SELECT b.*,
       CASE WHEN a.n_calls IS NULL THEN 'inserted'
            WHEN [a.n_calls, a.n_arrived, a.n_vanished, a.n_scored, a.n_headways, a.n_over]
               = [b.n_calls, b.n_arrived, b.n_vanished, b.n_scored, b.n_headways, b.n_over] THEN 'same_counts'
            ELSE 'updated' END AS change_type
FROM rebuilt b
LEFT JOIN service_daily_scorecard a USING (service_no, local_date)
