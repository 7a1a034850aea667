-- uses: fct_bus_calls
WITH choices AS (
    FROM (SELECT DISTINCT commuter_id, trip, route, leg, board_stop, service_no FROM itinerary_legs)
    WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT l.*, (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER pool) / 6e7 AS gap
    FROM choices l
    LEFT JOIN fct_bus_calls c ON c.bus_stop_code = board_stop AND c.service_no = l.service_no AND outcome = 'arrived'
    WINDOW pool AS (PARTITION BY commuter_id, trip, route, leg, board_stop ORDER BY arrived_at)
)
SELECT commuter_id, trip, route, leg, board_stop, count(DISTINCT service_no) AS n_services,
       count(*) FILTER (gap <= 60) AS n_gaps,
       sum(gap * gap) FILTER (gap <= 60) / nullif(2 * sum(gap) FILTER (gap <= 60), 0) AS expected_wait_minutes
FROM gaps
GROUP BY ALL
