WITH owned AS (
    SELECT row_id, r.test_suite, signature,
           coalesce(division, 'unowned') AS division, coalesce(team, 'unowned') AS team
    FROM test_executions r
    LEFT JOIN suite_owners USING (test_suite)
    LEFT JOIN (${events}) USING (row_id)
    WHERE r.execution_result IN ('FAILED', 'UNSTABLE') AND r.test_suite IS NOT NULL
), levels AS (
    SELECT 'team' AS owner_level, * FROM owned
    UNION ALL SELECT 'division', * REPLACE (NULL AS team) FROM owned
    UNION ALL SELECT 'all', * REPLACE (NULL AS division, NULL AS team) FROM owned
)
SELECT owner_level, division, team, count(DISTINCT row_id) AS failing_rows,
       count(DISTINCT test_suite) AS suites, count(signature) AS events, count(DISTINCT signature) AS signatures,
       first(signature ORDER BY frequency DESC, signature) AS top_signature
FROM (SELECT *, count(signature) OVER (PARTITION BY division, team, signature) AS frequency FROM levels)
GROUP BY ALL
