WITH matches AS (
    SELECT issue_id, test_suite AS suite, finished_at,
           CASE WHEN finished_at < opened_at THEN 'before' WHEN finished_at >= closed_at THEN 'after'
                ELSE 'open' END AS phase
    FROM (${dated_events}) JOIN (${issues}) USING (signature)
    WHERE issue_suite IS NULL OR issue_suite = test_suite
)
SELECT issue_id, count(*) FILTER (phase = 'before') AS events_before,
       count(*) FILTER (phase = 'open') AS events_open, count(*) FILTER (phase = 'after') AS events_after,
       count(DISTINCT suite) AS suites, max(finished_at) AS last_seen
FROM known_issues LEFT JOIN matches USING (issue_id)
GROUP BY ALL
