-- uses: fct_bus_calls
SELECT bus_stop_code, count(*) AS n_calls, count(*) FILTER (outcome = 'arrived') AS n_arrived,
       count(*) FILTER (outcome = 'vanished') AS n_vanished, count(*) FILTER (outcome = 'unknown') AS n_unknown,
       n_arrived / n_calls AS arrived_share, n_vanished / n_calls AS vanished_share,
       n_unknown / n_calls AS unknown_share
FROM fct_bus_calls
GROUP BY ROLLUP (bus_stop_code)
HAVING n_calls > 0
