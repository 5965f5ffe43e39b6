WITH copies AS (
    SELECT * EXCLUDE (row_id, received_at, events), min(row_id) AS first_row_id, count(*) AS copies,
           min(received_at) AS first_received, max(received_at) AS last_received,
           coalesce(sum(events) - first(events ORDER BY row_id), 0)::BIGINT AS surplus_events
    FROM test_executions
    LEFT JOIN (SELECT row_id, count(*) AS events FROM (${events}) GROUP BY ALL) USING (row_id)
    GROUP BY ALL
)
SELECT first_row_id, build_id, test_suite, copies, first_received, last_received, surplus_events
FROM copies
WHERE copies > 1
