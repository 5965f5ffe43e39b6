WITH weeks AS (
    SELECT test_suite, week_start, count(*) AS executions FROM (${dated_rows}) GROUP BY ALL
), seen AS (
    SELECT test_suite, signature, week_start, count(*) AS events FROM (${dated_events}) GROUP BY ALL
), fitted AS (
    SELECT test_suite, signature, count(*) AS weeks, count(events) AS weeks_seen, sum(events)::BIGINT AS events,
           regr_slope(coalesce(events, 0) / executions, (week_start - DATE '2025-01-06') / 7) AS slope
    FROM (SELECT test_suite, signature FROM seen GROUP BY ALL HAVING count(*) >= 3)
    JOIN weeks USING (test_suite)
    LEFT JOIN seen USING (test_suite, signature, week_start)
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(slope) <= 1e-12, 0, slope) AS slope) FROM fitted
