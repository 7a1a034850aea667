-- uses: int_bus_polls
WITH queues AS (
    SELECT *, [epoch_us(t) FOR t IN [eta_1, eta_2, eta_3]] AS shown,
           [epoch_us(t) FOR t IN [prev_eta_1, prev_eta_2, prev_eta_3]] AS earlier
    FROM int_bus_polls
), priced AS (
    SELECT *, [list_avg([abs(shown[i] - earlier[i + s]) FOR i IN [1, 2, 3]]) FOR s IN [0, 1, 2]] AS costs FROM queues
), aligned AS (
    SELECT *, CASE WHEN list_min(costs) IS NOT NULL THEN list_position(costs, list_min(costs)) - 1 END AS shift,
           shift IS NULL OR epoch_us(polled_at) - epoch_us(prev_polled_at) > 420000000 AS starts_session,
           count(*) FILTER (starts_session) OVER (PARTITION BY bus_stop_code, service_no ORDER BY polled_at)
               AS session_no
    FROM priced
)
SELECT bus_stop_code, service_no, polled_at,
       costs[1] / 1e6 AS cost_0, costs[2] / 1e6 AS cost_1, costs[3] / 1e6 AS cost_2,
       shift::int AS shift, starts_session, session_no,
       coalesce(sum(shift) FILTER (NOT starts_session) OVER session, 0)::bigint AS buses_gone
FROM aligned
WINDOW session AS (PARTITION BY bus_stop_code, service_no, session_no ORDER BY polled_at)
