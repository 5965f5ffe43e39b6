SELECT execution_result, count(DISTINCT row_id) AS executions,
       count(DISTINCT row_id) FILTER (${is_filled}) AS with_message,
       count(DISTINCT row_id) FILTER (test_suite IS NULL) AS without_suite,
       CASE WHEN execution_result IN ('FAILED', 'UNSTABLE') THEN 'counted'
            WHEN regexp_full_match(upper(execution_result),
                 '[\t-\r\x1c-\x20\x85\p{Z}]*(FAILED|UNSTABLE)[\t-\r\x1c-\x20\x85\p{Z}]*') THEN 'near_miss'
            ELSE 'ignored' END AS treatment
FROM (${log_messages})
GROUP BY execution_result
