WITH results AS (
    SELECT '' AS scope, *, [failure_message_1, failure_message_2] AS messages FROM (${corrections_upsert})
), touched AS (
    SELECT test_suite FROM test_executions SEMI JOIN result_corrections USING (row_id)
    UNION SELECT test_suite FROM results SEMI JOIN result_corrections USING (row_id)
)
SELECT * EXCLUDE (scope), EXISTS (FROM touched WHERE touched.test_suite = report.test_suite) AS refreshed
FROM (${top_five_report}) report
