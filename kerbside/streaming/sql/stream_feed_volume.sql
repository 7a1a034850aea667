-- uses: counted_responses
SELECT collector_id, to_timestamp((floor(epoch(polled_at) / 900) - back) * 900) AS window_start,
       count(*) AS n_responses, count(*) FILTER (shown = 0) AS n_empty,
       sum(shown)::bigint AS n_predictions, sum(live)::bigint AS n_live
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM counted_responses)
GROUP BY ALL
