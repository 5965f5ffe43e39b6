WITH issues AS (${issues}), judged AS (
    SELECT test_suite, signature,
           EXISTS (FROM issues i
                   WHERE i.signature = e.signature AND (issue_suite IS NULL OR issue_suite = test_suite)
                     AND finished_at >= opened_at AND (closed_at IS NULL OR closed_at > finished_at)) AS covered
    FROM (${events}) e
), counts AS (
    SELECT test_suite, signature,
           count(*) FILTER (NOT covered) AS untracked_events, count(*) FILTER (covered) AS covered_events
    FROM judged
    GROUP BY ALL
)
SELECT test_suite,
       row_number() OVER (PARTITION BY test_suite ORDER BY untracked_events DESC, signature)::INT AS error_rank,
       signature, untracked_events, covered_events
FROM counts
WHERE untracked_events > 0
QUALIFY error_rank <= 5
