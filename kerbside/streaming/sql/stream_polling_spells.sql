WITH marked AS (
    SELECT bus_stop_code, polled_at,
           polled_at > lag(polled_at) OVER (PARTITION BY bus_stop_code ORDER BY polled_at) + INTERVAL 7 MINUTE
               AS follows_gap
    FROM raw_arrivals
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY bus_stop_code ORDER BY polled_at) AS spell FROM marked
)
SELECT bus_stop_code, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at, count(*) AS n_polls,
       (SELECT max(polled_at) FROM raw_arrivals) > last_polled_at + INTERVAL 7 MINUTE AS went_silent
FROM numbered
GROUP BY bus_stop_code, spell
