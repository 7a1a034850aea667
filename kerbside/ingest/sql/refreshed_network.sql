WITH RECURSIVE pages AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.value') AS records
    FROM reference_pages
    WHERE dataset IN ('BusStops', 'BusRoutes', 'BusServices')
), good AS (
    FROM pages
    WHERE http_status = 200 AND json_type(records) = 'ARRAY'
    QUALIFY page_id = min(page_id) OVER (PARTITION BY feed_id, dataset, skip_rows)
), followed AS (
    FROM good WHERE skip_rows = 0
    UNION ALL
    SELECT good.* FROM followed JOIN good USING (feed_id, dataset)
    WHERE good.skip_rows = followed.skip_rows + 500 AND json_array_length(followed.records) > 0
), replaced AS (
    SELECT DISTINCT dataset FROM pages
    WHERE NOT EXISTS (FROM pages ANTI JOIN (FROM followed WHERE json_array_length(records) = 0)
        USING (feed_id, dataset))
)
SELECT dataset, loaded_at, payload FROM raw_reference ANTI JOIN replaced USING (dataset)
UNION ALL
SELECT dataset, (SELECT max(fetched_at) FROM reference_pages), unnest(json_extract(records, '$[*]'))::varchar
FROM followed SEMI JOIN replaced USING (dataset)
