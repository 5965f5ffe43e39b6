WITH events AS (${events}), issues AS (${issues}), verdicts AS (${verdicts}), finals AS (
    SELECT *, (SELECT coalesce(list(signature), []) FROM events e WHERE e.row_id = t.row_id) AS errors
    FROM test_executions t
    WHERE build_id IS NOT NULL AND test_suite IS NOT NULL AND test_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY build_id, test_suite, test_name ORDER BY attempt DESC NULLS LAST, row_id DESC)
), failures AS (
    SELECT *, (SELECT min(issue_id) FROM issues i
               WHERE list_contains(f.errors, i.signature) AND (issue_suite IS NULL OR issue_suite = f.test_suite)
                 AND f.finished_at >= opened_at AND (closed_at IS NULL OR closed_at > f.finished_at)) AS issue_id
    FROM finals f
    WHERE execution_result IN ('FAILED', 'UNSTABLE')
), inherited AS (
    SELECT f.row_id
    FROM failures f JOIN builds b USING (build_id)
    JOIN failures p ON (p.build_id, p.test_suite, p.test_name) = (b.parent_build_id, f.test_suite, f.test_name)
    WHERE list_has_any(f.errors, p.errors) OR len(f.errors) + len(p.errors) = 0
), flaky AS (
    SELECT f.row_id
    FROM failures f JOIN verdicts v USING (test_suite, test_name)
    WHERE v.build_id <> f.build_id
      AND v.finished_at < f.finished_at AND v.finished_at >= f.finished_at - INTERVAL 14 DAY
    GROUP BY f.row_id, v.build_id
    HAVING count(DISTINCT v.is_failing) = 2
)
SELECT build_id, test_suite, test_name, row_id,
       CASE WHEN issue_id IS NOT NULL THEN 'tracked'
            WHEN row_id IN (FROM inherited) THEN 'inherited'
            WHEN row_id IN (FROM flaky) THEN 'flaky'
            ELSE 'new' END AS triage,
       issue_id
FROM failures
