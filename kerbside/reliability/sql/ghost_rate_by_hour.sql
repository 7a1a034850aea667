-- uses: fct_bus_calls
SELECT service_no, isodow(due) <= 5 AS is_weekday, hour(due)::int AS local_hour, count(*) AS n_calls,
       count(*) FILTER (is_ghost) AS n_vanished, avg(is_ghost::int) AS ghost_rate,
       count(*) FILTER (is_ghost AND last_was_gps) AS n_vanished_live,
       avg(last_minutes_away) FILTER (is_ghost) AS mean_minutes_away
FROM (SELECT *, make_timestamp(epoch_us(last_eta)) + INTERVAL 8 HOUR AS due,
    outcome = 'vanished' AS is_ghost FROM fct_bus_calls)
WHERE service_no IS NOT NULL
GROUP BY ALL
