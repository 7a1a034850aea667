-- uses: commute_legs
WITH rides AS (
    FROM commute_legs WHERE n_stops > 0
), nominations AS (
    SELECT commuter_id, 'board' AS role, board_stop AS bus_stop_code FROM rides
    UNION ALL SELECT commuter_id, 'alight', alight_stop FROM rides
    UNION ALL SELECT commuter_id, 'upstream', bus_stop_code FROM rides JOIN stg_bus_routes USING (service_no, direction)
              WHERE stop_sequence = board_sequence - 1
    UNION ALL SELECT commuter_id, 'midpoint', bus_stop_code FROM rides JOIN stg_bus_routes USING (service_no, direction)
              WHERE stop_sequence = floor((board_sequence + alight_sequence) / 2)
)
SELECT bus_stop_code, string_agg(DISTINCT role, ',' ORDER BY role) AS roles, count(DISTINCT commuter_id) AS n_commuters,
       bus_stop_code IN (SELECT bus_stop_code FROM watched_stops) AS is_watched
FROM nominations
WHERE bus_stop_code IS NOT NULL
GROUP BY bus_stop_code
