-- uses: consecutive_legs, fct_bus_calls
WITH transfers AS (
    FROM (SELECT DISTINCT first_leg.alight_stop, first_leg.service_no AS from_service,
                          second_leg.board_stop, second_leg.service_no AS to_service FROM consecutive_legs)
    WHERE COLUMNS(*) IS NOT NULL
), arrivals AS (
    SELECT bus_stop_code, service_no, epoch_us(arrived_at) AS us FROM fct_bus_calls WHERE outcome = 'arrived'
), connections AS (
    SELECT t.*, a.us, CASE WHEN b.us - a.us <= 3600000000 THEN (b.us - a.us) / 6e7 END AS wait
    FROM transfers t
    LEFT JOIN arrivals a ON a.bus_stop_code = alight_stop AND a.service_no = from_service
    ASOF LEFT JOIN arrivals b ON b.bus_stop_code = board_stop AND b.service_no = to_service AND a.us + 120000000 <= b.us
)
SELECT alight_stop, from_service, board_stop, to_service, count(us) AS n_arrivals, count(wait) AS n_connected,
       avg(wait) AS mean_wait_minutes, max(wait) AS max_wait_minutes
FROM connections
GROUP BY ALL
