SELECT commuter_id, trip, route, a.leg, a AS first_leg, b AS second_leg
FROM itinerary_legs a
JOIN itinerary_legs b USING (commuter_id, trip, route)
WHERE b.leg = a.leg::bigint + 1
