WITH daily AS (
    SELECT signature, run_day, count(*) AS events, count(DISTINCT test_suite) AS suites
    FROM (${dated_events})
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(b.events), 0)::BIGINT FROM daily b
               WHERE b.signature = d.signature AND d.run_day - b.run_day BETWEEN 1 AND 14) AS baseline_events
    FROM daily d
)
SELECT *, 14 * events / nullif(baseline_events, 0) AS spike_ratio
FROM compared
WHERE events >= 5 AND 14 * events >= 3 * baseline_events
  AND run_day >= (SELECT min(finished_at)::DATE + 14 FROM test_executions)
