-- Per scope and suite of the relation results: all errors in rank order, and the status totals.
WITH texts AS (
    SELECT *, generate_subscripts(messages, 1) AS message_pos, unnest(messages) AS message_raw
    FROM results
), errors AS (
    SELECT scope, test_suite, signature, count(*) AS events,
           sum(is_failed)::BIGINT AS failed, sum(is_unstable)::BIGINT AS unstable,
           first(message_raw ORDER BY message_pos, row_id) AS message
    FROM (${events_of_messages})
    GROUP BY ALL
), totals AS (
    SELECT scope, test_suite,
           count(*) FILTER (execution_result = 'FAILED') AS failed_rows,
           count(*) FILTER (execution_result = 'UNSTABLE') AS unstable_rows
    FROM results
    GROUP BY ALL
)
SELECT scope, test_suite, failed_rows, unstable_rows, sum(events)::BIGINT AS all_events,
       list(message ORDER BY errors.events DESC, signature) AS message,
       list(events ORDER BY errors.events DESC, signature) AS events,
       list(failed ORDER BY errors.events DESC, signature) AS failed,
       list(unstable ORDER BY errors.events DESC, signature) AS unstable
FROM errors JOIN totals USING (scope, test_suite)
GROUP BY ALL
