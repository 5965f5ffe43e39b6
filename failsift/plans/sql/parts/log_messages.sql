SELECT '' AS scope, *, unnest([1, 2]) AS message_pos,
       unnest([failure_message_1, failure_message_2]) AS message_raw
FROM test_executions
