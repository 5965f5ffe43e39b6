SELECT '' AS scope, *, [failure_message_1, failure_message_2] AS messages FROM test_executions
