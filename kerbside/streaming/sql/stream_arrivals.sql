-- uses: stg_arrivals
FROM stg_arrivals
