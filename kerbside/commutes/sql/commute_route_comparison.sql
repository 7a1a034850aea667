-- uses: commute_route_totals, leg_waits
WITH timed AS (
    SELECT commuter_id, trip, route, n_stops, ride_km, if(count(wait) = n_legs, sum(wait), NULL) AS wait_minutes
    FROM commute_route_totals
    LEFT JOIN (SELECT commuter_id, trip, route, leg, min(expected_wait_minutes) AS wait FROM leg_waits GROUP BY ALL)
        USING (commuter_id, trip, route)
    WHERE is_complete AND trip IS NOT NULL AND route IS NOT NULL
    GROUP BY commuter_id, trip, route, n_stops, ride_km, n_legs
), compared AS (
    SELECT *, (wait_minutes <= min(wait_minutes) OVER (PARTITION BY commuter_id, trip) + 1e-6) IS TRUE AS is_least
    FROM timed
)
SELECT * EXCLUDE (is_least),
       is_least AND row_number() OVER (PARTITION BY commuter_id, trip, is_least ORDER BY n_stops, route) = 1 AS is_best
FROM compared
