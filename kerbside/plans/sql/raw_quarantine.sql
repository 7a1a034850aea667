-- uses: unreadable_findings, typed_buses
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY loaded_at DESC, payload) AS n FROM raw_reference
), records AS (
    WITH raw_reference AS (SELECT dataset, n AS loaded_at, payload FROM numbered) FROM (${typed_records})
), given(source, id, n, payload) AS (
    SELECT 'arrivals', id, id, payload FROM raw_arrivals UNION ALL SELECT dataset, NULL, n, payload FROM numbered
), staged(source, n, key_text, lacks_value) AS (
    SELECT 'arrivals', id, format('{}|{}|{}|{}', epoch_us(polled_at), bus_stop_code, service_no, slot), monitored IS NULL
    FROM typed_buses
    WHERE estimated_arrival IS NOT NULL
    UNION ALL
    SELECT dataset, loaded_at, record_key, lacks_stop FROM records
), faults AS (
    SELECT source, n, id, payload,
           CASE WHEN bool_or(is_unreadable) THEN 'unreadable'
                WHEN bool_or(lacks_value) OR count(key_text) < count(lacks_value) THEN 'missing_value'
                WHEN count(DISTINCT key_text) < count(key_text) THEN 'repeats_itself'
           END AS fault
    FROM given
    LEFT JOIN (SELECT DISTINCT source, payload, true AS is_unreadable FROM unreadable_findings) USING (source, payload)
    LEFT JOIN staged USING (source, n)
    GROUP BY ALL
), beaten AS (
    SELECT DISTINCT source, n, 'duplicate' AS fate
    FROM staged
    JOIN faults USING (source, n)
    WHERE fault IS NULL
    QUALIFY n > min(n) OVER (PARTITION BY source, key_text)
)
SELECT source, id, sha256(payload) AS payload_sha256, coalesce(fault, fate) AS reason
FROM faults
LEFT JOIN beaten USING (source, n)
