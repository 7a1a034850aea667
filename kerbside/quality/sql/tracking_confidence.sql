-- uses: queue_alignment
SELECT bus_stop_code, service_no, count(*) AS n_polls, max(session_no) AS n_sessions,
       avg(costs[1]) FILTER (NOT starts_session) AS mean_cost_seconds,
       avg(((round(costs[2] - costs[1], 6) <= 60) IS TRUE)::int) FILTER (NOT starts_session) AS doubtful_share,
       avg((costs[1] > 180)::int) FILTER (NOT starts_session) AS forced_share
FROM (SELECT *, list_sort([cost_0, cost_1, cost_2]) AS costs FROM queue_alignment)
GROUP BY ALL
