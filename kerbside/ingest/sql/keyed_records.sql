-- uses: typed_records
SELECT dataset, record_key, count(*) AS n, list_sort(list(DISTINCT content)) AS contents
FROM typed_records
WHERE record_key IS NOT NULL
GROUP BY ALL
