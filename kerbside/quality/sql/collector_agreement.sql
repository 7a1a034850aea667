-- uses: int_bus_polls
WITH polls AS (
    SELECT *, epoch_us(polled_at) AS micros, [epoch_us(t) FOR t IN [eta_1, eta_2, eta_3]] AS shown
    FROM int_bus_polls
    JOIN (SELECT bus_stop_code, polled_at, min(collector_id) AS collector_id FROM raw_arrivals GROUP BY ALL)
        USING (bus_stop_code, polled_at)
), compared AS (
    SELECT unnest([a.collector_id, b.collector_id]) AS own_id, unnest([b.collector_id, a.collector_id]) AS peer_id,
           unnest([a.micros - a.shown[1], b.micros - b.shown[1]]) > 120e6 AS is_overdue, (b.micros - a.micros) / 1e6 AS apart,
           list_min([
               list_avg([abs(b.shown[i] - a.shown[i + s]) FOR i IN [1, 2, 3]])
               FOR s IN [0, 1, 2]
               IF len([t FOR t IN a.shown[:s] IF t NOT BETWEEN a.micros - 120000000 AND b.micros + 120000000]) = 0
           ]) / 1e6 AS difference
    FROM polls a
    JOIN polls b
        ON a.bus_stop_code = b.bus_stop_code AND a.service_no IS NOT DISTINCT FROM b.service_no AND a.micros < b.micros
    WHERE a.collector_id <> b.collector_id AND b.micros - a.micros <= 60e6
)
SELECT own_id AS collector_id, count(*) AS n_compared, count(DISTINCT peer_id) AS n_peers,
       avg(apart) AS mean_seconds_apart, avg(difference) AS mean_difference_seconds,
       avg((difference > 60)::int) AS disagreement_share, avg(is_overdue::int) AS overdue_share
FROM compared
WHERE difference IS NOT NULL
GROUP BY ALL
