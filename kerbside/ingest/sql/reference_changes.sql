-- uses: keyed_records, refreshed_network
WITH refreshed AS (
    WITH raw_reference AS (FROM refreshed_network) FROM (${keyed_records})
)
SELECT dataset, record_key, if(a.n IS NULL, 'added', if(b.n IS NULL, 'removed', 'changed')) AS change_type,
       coalesce(a.n, 0) AS n_old, coalesce(b.n, 0) AS n_new
FROM keyed_records a
FULL JOIN refreshed b USING (dataset, record_key)
WHERE a.contents IS DISTINCT FROM b.contents
