SELECT row_id, test_suite, execution_result, failure_message_1, failure_message_2, correction_id
FROM result_corrections
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY corrected_at DESC, correction_id DESC) = 1
    AND NOT withdrawn
UNION ALL
SELECT row_id, test_suite, execution_result, failure_message_1, failure_message_2, NULL
FROM test_executions ANTI JOIN result_corrections USING (row_id)
