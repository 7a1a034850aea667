-- uses: session_headways, network_history
WITH dated AS (
    SELECT dataset, [valid_from, coalesce(valid_to, 'infinity')] AS loaded_at, payload FROM network_history
), routes AS (
    WITH raw_reference AS (FROM dated) FROM (${stg_bus_routes})
), services AS (
    WITH raw_reference AS (FROM dated) FROM (${stg_bus_services})
), asked AS (
    SELECT * EXCLUDE (scheduled_max_minutes), unnest([arrived_at, timestamptz '9999-01-01 00:00:00Z']) AS instant
    FROM session_headways
    WHERE service_no IS NOT NULL
), directed AS (
    SELECT a.*, min(r.direction) FILTER (r.loaded_at[1] <= instant AND instant < r.loaded_at[2]) AS direction
    FROM asked a
    LEFT JOIN routes r USING (bus_stop_code, service_no)
    GROUP BY ALL
), scheduled AS (
    SELECT d.*,
           max(CASE period WHEN 'AM peak' THEN am_peak_freq_max WHEN 'AM off-peak' THEN am_offpeak_freq_max
                           WHEN 'PM peak' THEN pm_peak_freq_max ELSE pm_offpeak_freq_max END)
               FILTER (s.loaded_at[1] <= instant AND instant < s.loaded_at[2]) AS longest
    FROM directed d
    LEFT JOIN services s USING (service_no, direction)
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (instant, direction, longest), max(longest) FILTER (instant = arrived_at) AS past,
           max(longest) FILTER (instant <> arrived_at) AS present
    FROM scheduled
    GROUP BY ALL
)
SELECT service_no, arrived_at_sgt::date AS local_date, period, count(*) AS n_headways, count(past) AS n_scheduled,
       count(*) FILTER (headway_minutes > past) AS n_over,
       count(*) FILTER (headway_minutes > present) AS n_over_current,
       count(*) FILTER (past IS DISTINCT FROM present) AS n_rescheduled,
       count(*) FILTER (coalesce(headway_minutes > past, false) <> coalesce(headway_minutes > present, false))
           AS n_misjudged
FROM judged
GROUP BY ALL
