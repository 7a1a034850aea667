SELECT r.*, CASE WHEN p.polled_at >= requested_at - INTERVAL 7 MINUTE THEN p.polled_at END AS polled_at
FROM (SELECT DISTINCT * FROM journey_requests) r
ASOF LEFT JOIN raw_arrivals p ON p.bus_stop_code = r.from_stop AND r.requested_at >= p.polled_at
