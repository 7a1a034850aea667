"""Explicit schemas for the input tables. Readers never rely on schema inference."""

ITINERARY_FILE = "trip string, route string, leg int, service_no string, direction int, board_stop string, alight_stop string"

SCHEMAS = {
    "raw_arrivals": "id bigint, polled_at timestamp, bus_stop_code string, payload string, collector_id bigint",
    "landed_responses": (
        "response_id bigint, collector_id bigint, polled_at timestamp, bus_stop_code string, "
        "http_status int, body string, landed_at timestamp"
    ),
    "watched_stops": "collector_id bigint, bus_stop_code string, stop_type string",
    "raw_reference": "dataset string, loaded_at timestamp, payload string",
    "reference_pages": (
        "page_id bigint, feed_id bigint, dataset string, skip_rows int, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "reference_loads": "load_id bigint, feed_id bigint, dataset string, loaded_at timestamp, records array<string>",
    "itinerary_legs": f"commuter_id bigint, {ITINERARY_FILE}",
    "itinerary_uploads": "upload_id bigint, commuter_id bigint, uploaded_at timestamp, csv_text string",
    "journey_requests": "request_id bigint, requested_at timestamp, from_stop string, to_stop string",
    "stop_searches": "search_id bigint, search_text string",
}


def column_types(schema: str) -> dict[str, str]:
    return dict(field.split() for field in schema.split(", "))
