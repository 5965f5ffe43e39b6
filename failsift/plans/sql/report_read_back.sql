WITH results AS (
    SELECT 'failure_report' AS scope, row_id, test_suite, execution_result,
           [failure_message_1, failure_message_2] AS messages
    FROM test_executions
    UNION ALL
    SELECT 'custom_columns_report', row_number() OVER (ORDER BY result_id), test_group, verdict,
           [step_error, setup_error, teardown_error, exit_code::VARCHAR]
    FROM rig_results
), blocks AS (
    SELECT scope AS report_name, test_suite, generate_subscripts(events, 1)::INT AS error_rank,
           unnest(message) AS message, unnest(events) AS events,
           unnest(failed) AS failed_tests, unnest(unstable) AS unstable_tests
    FROM (${ranked_errors})
)
SELECT * FROM blocks WHERE error_rank <= if(report_name = 'failure_report', 5, 10)
