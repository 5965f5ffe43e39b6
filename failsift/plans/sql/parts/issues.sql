WITH texts AS (SELECT *, sample_message AS message_raw FROM known_issues)
SELECT issue_id, test_suite AS issue_suite, signature, opened_at, closed_at
FROM texts JOIN (${masking}) USING (message_raw)
WHERE ${is_filled}
