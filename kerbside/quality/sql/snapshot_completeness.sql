SELECT collector_id, polled_at, count(DISTINCT bus_stop_code) AS n_expected,
       count(DISTINCT bus_stop_code) FILTER (id IS NOT NULL) AS n_captured, n_expected = n_captured AS is_complete,
       coalesce(string_agg(DISTINCT bus_stop_code, ',' ORDER BY bus_stop_code) FILTER (id IS NULL), '') AS missing_stops
FROM (SELECT DISTINCT collector_id, polled_at FROM raw_arrivals)
LEFT JOIN watched_stops USING (collector_id)
LEFT JOIN raw_arrivals USING (collector_id, polled_at, bus_stop_code)
GROUP BY collector_id, polled_at
