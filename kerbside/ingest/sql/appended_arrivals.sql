-- uses: saved_responses
SELECT -response_id AS id, polled_at, bus_stop_code, body AS payload, collector_id FROM saved_responses
