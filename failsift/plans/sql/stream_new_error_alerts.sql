SELECT test_suite, signature, row_id, build_id, received_at, execution_result, message_raw
FROM (${events})
QUALIFY row_number() OVER (PARTITION BY test_suite, signature ORDER BY received_at, row_id) = 1
