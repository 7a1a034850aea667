WITH loads AS (
    SELECT *, row_number() OVER published AS n, lead(loaded_at) OVER published AS replaced_at
    FROM (FROM reference_loads QUALIFY load_id = max(load_id) OVER (PARTITION BY feed_id, dataset, loaded_at))
    WINDOW published AS (PARTITION BY feed_id, dataset ORDER BY loaded_at)
), elements AS MATERIALIZED (
    SELECT *, row_number() OVER () AS element FROM (SELECT DISTINCT * EXCLUDE (records), unnest(records) AS payload FROM loads)
), typed AS (
    WITH raw_reference AS (SELECT dataset, element AS loaded_at, payload FROM elements)
    SELECT loaded_at AS element, record_key, content FROM (${typed_records})
), held AS (
    SELECT feed_id, dataset, record_key, n, loaded_at, replaced_at, list_sort(list(DISTINCT content)) AS contents,
           list(payload) AS payloads
    FROM elements
    JOIN typed USING (element)
    WHERE record_key IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(n) OVER record <> n - 1 OR lag(contents) OVER record <> contents, true) AS is_new
    FROM held
    WINDOW record AS (PARTITION BY feed_id, dataset, record_key ORDER BY n)
)
SELECT feed_id, dataset, record_key, version_no, min(loaded_at) AS valid_from, last(replaced_at ORDER BY n) AS valid_to,
       unnest(first(payloads ORDER BY n)) AS payload
FROM (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY feed_id, dataset, record_key ORDER BY n))::int AS version_no
    FROM marked
)
GROUP BY feed_id, dataset, record_key, version_no
