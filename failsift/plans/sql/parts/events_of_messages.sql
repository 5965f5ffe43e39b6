-- The events of the relation texts, which has one row per message of an execution (scope, row_id).
SELECT texts.*, signature,
       (execution_result = 'FAILED')::INT AS is_failed,
       (execution_result = 'UNSTABLE')::INT AS is_unstable
FROM texts JOIN (${masking}) USING (message_raw)
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND test_suite IS NOT NULL AND ${is_filled}
QUALIFY row_number() OVER (PARTITION BY scope, row_id, signature ORDER BY message_pos) = 1
