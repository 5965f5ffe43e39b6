WITH marked AS (
    SELECT *, finished_at > lag(finished_at) OVER (PARTITION BY signature ORDER BY finished_at)
                            + INTERVAL 30 MINUTES AS after_pause
    FROM (${events})
    WHERE received_at <= finished_at + INTERVAL 24 HOURS
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY signature ORDER BY finished_at) AS burst
    FROM marked
)
SELECT signature, min(finished_at) AS burst_start, max(finished_at) AS burst_end,
       count(*) AS events, count(DISTINCT test_suite) AS suites
FROM numbered
GROUP BY signature, burst
HAVING events >= 5 AND suites >= 3
