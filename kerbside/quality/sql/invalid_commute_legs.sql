-- uses: commute_legs
SELECT commuter_id, trip, route, leg, service_no, direction, board_stop, alight_stop, board_sequence, alight_sequence,
       if(board_sequence IS NULL, 'board_not_on_route',
           if(alight_sequence IS NULL, 'alight_not_on_route', 'wrong_order')) AS reason
FROM commute_legs
WHERE (n_stops > 0) IS NOT TRUE
