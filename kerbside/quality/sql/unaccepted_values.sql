-- uses: stg_arrivals, commute_legs
WITH offending(model, column_name, value_text) AS (
    SELECT 'stg_arrivals', 'slot', slot::varchar FROM stg_arrivals WHERE slot NOT IN (1, 2, 3)
    UNION ALL SELECT 'commute_legs', 'trip', trip FROM commute_legs WHERE trip NOT IN ('to_work', 'to_home')
    UNION ALL SELECT 'commute_legs', 'route', route FROM commute_legs WHERE route NOT IN ('A', 'B')
)
SELECT *, count(*) AS n_rows FROM offending GROUP BY ALL
