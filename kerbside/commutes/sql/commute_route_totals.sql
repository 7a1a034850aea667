-- uses: commute_legs
WITH chosen AS (
    SELECT *, (n_stops > 0) IS TRUE AS is_valid
    FROM commute_legs
    QUALIFY row_number() OVER (PARTITION BY commuter_id, trip, route, leg ORDER BY is_valid DESC, n_stops, ride_km) = 1
)
SELECT commuter_id, trip, route, count(*) AS n_legs, bool_and(is_valid) AS is_complete,
       if(is_complete, sum(chosen.n_stops), NULL)::bigint AS n_stops,
       if(is_complete AND count(chosen.ride_km) = n_legs, sum(chosen.ride_km), NULL)::decimal(9, 3) AS ride_km
FROM chosen
GROUP BY commuter_id, trip, route
