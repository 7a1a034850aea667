-- uses: first_visit_rides
FROM first_visit_rides SEMI JOIN journey_requests USING (from_stop, to_stop)
