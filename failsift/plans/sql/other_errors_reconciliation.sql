WITH per_row AS (
    SELECT row_id, count(*) AS events, count(error_rank) AS in_top
    FROM (${events}) LEFT JOIN (${top_errors_per_suite}) USING (test_suite, signature)
    GROUP BY ALL
)
SELECT test_suite, count(*) AS failing_rows,
       count(*) FILTER (events IS NULL) AS no_message_rows,
       count(*) FILTER (in_top = 0) AS tail_only_rows,
       count(*) FILTER (in_top = 1) AS one_top_rows,
       count(*) FILTER (in_top = 2) AS two_top_rows,
       other_events, other_failed_tests + other_unstable_tests AS reported_other_tests
FROM test_executions
LEFT JOIN per_row USING (row_id)
LEFT JOIN (${failure_report}) USING (test_suite)
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND test_suite IS NOT NULL
GROUP BY ALL
