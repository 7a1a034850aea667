-- uses: saved_responses
SELECT collector_id, polled_at, count(*) AS n_responses, count(*) FILTER (NOT is_fetched) AS n_skipped,
       count(*) FILTER (is_fetched AND NOT has_services) AS n_bad_bodies,
       coalesce(sum(json_array_length(CASE WHEN is_fetched AND has_services THEN body END, '$.Services')), 0)::bigint
           AS n_services,
       count(*) FILTER (response_id IN (SELECT response_id FROM saved_responses)) AS n_saved,
       if(n_bad_bodies > 0, 'aborted', if(n_saved > 0, 'saved', 'nothing_new')) AS status
FROM screened_responses
GROUP BY collector_id, polled_at
