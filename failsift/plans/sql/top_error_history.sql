WITH leaders AS (
    SELECT test_suite, week_start, signature, count(*) AS events
    FROM (${dated_events})
    GROUP BY test_suite, week_start, signature
    QUALIFY row_number() OVER (PARTITION BY test_suite, week_start ORDER BY count(*) DESC, signature) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY test_suite ORDER BY week_start)
              - row_number() OVER (PARTITION BY test_suite, signature ORDER BY week_start) AS run
    FROM leaders
)
SELECT test_suite, min(week_start) AS valid_from,
       lead(min(week_start)) OVER (PARTITION BY test_suite ORDER BY min(week_start)) AS valid_to,
       signature, count(*) AS weeks, sum(events)::BIGINT AS events
FROM runs
GROUP BY test_suite, signature, run
