-- uses: loaded_arrivals
SELECT bus_stop_code, polled_at, collector_id, sha256(payload) AS payload_sha256, is_new FROM loaded_arrivals
