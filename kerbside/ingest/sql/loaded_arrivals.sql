-- uses: appended_arrivals
SELECT *, false AS is_new FROM raw_arrivals
UNION ALL BY NAME
SELECT *, true AS is_new FROM appended_arrivals
