SELECT dataset, loaded_at, (CASE WHEN json_valid(payload) THEN payload END)::json AS record
FROM raw_reference
