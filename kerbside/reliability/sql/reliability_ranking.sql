-- uses: bunched_headways
WITH services AS (
    SELECT period, service_no, count(*) AS n_headways,
           count(*) FILTER (headway_minutes > scheduled_max_minutes) AS n_over
    FROM session_headways
    WHERE scheduled_max_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_over / n_headways AS over_share,
       (dense_rank() OVER (PARTITION BY period ORDER BY over_share DESC))::int AS unreliability_rank,
       (SELECT count(*) FROM bunched_headways b WHERE b.period = s.period AND b.service_no = s.service_no) AS n_bunching
FROM services s
