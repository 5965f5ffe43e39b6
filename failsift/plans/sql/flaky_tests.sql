WITH history AS (
    SELECT *, is_failing <> lag(is_failing) OVER (PARTITION BY test_suite, test_name ORDER BY place) AS is_flip,
           count(DISTINCT is_failing) OVER (PARTITION BY test_suite, test_name, build_id) = 2 AS is_mixed
    FROM (${verdicts})
)
SELECT test_suite, test_name, count(*) AS verdicts, count(*) FILTER (is_failing) AS failing,
       count(*) FILTER (is_flip) AS flips, flips / (verdicts - 1) AS flip_rate,
       count(DISTINCT build_id) FILTER (is_mixed) AS mixed_builds
FROM history
GROUP BY test_suite, test_name
HAVING flips > 0
