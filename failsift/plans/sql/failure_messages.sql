SELECT row_id, message_pos, 'failure_message_' || message_pos AS message_source,
       test_suite, execution_result, message_raw
FROM (${log_messages})
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND ${is_filled}
