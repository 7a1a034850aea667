SELECT *,
       (http_status = 200 AND polled_at IS NOT NULL) IS TRUE
           AND EXISTS (FROM watched_stops w WHERE w.collector_id = r.collector_id AND w.bus_stop_code = r.bus_stop_code)
               AS is_fetched,
       (json_type(CASE WHEN json_valid(body) THEN body END, '$.Services') = 'ARRAY') IS TRUE AS has_services
FROM (SELECT DISTINCT * FROM landed_responses) r
