WITH weeks AS (
    SELECT r.test_suite, week_start, count(DISTINCT row_id) AS executions,
           count(DISTINCT row_id) FILTER (r.execution_result IN ('FAILED', 'UNSTABLE')) AS failing,
           count(DISTINCT signature) AS signatures
    FROM (${dated_rows}) r LEFT JOIN (${events}) USING (row_id)
    GROUP BY ALL
)
SELECT *, failing / executions AS failure_rate,
       (SELECT p.failing / p.executions FROM weeks p
        WHERE p.test_suite = w.test_suite AND p.week_start = w.week_start - 7) AS previous_rate,
       (SELECT sum(p.failing) / sum(p.executions) FROM weeks p
        WHERE p.test_suite = w.test_suite AND w.week_start - p.week_start BETWEEN 0 AND 21) AS four_week_rate
FROM weeks w
