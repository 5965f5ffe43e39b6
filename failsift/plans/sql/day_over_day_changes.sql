WITH days AS (
    SELECT *, lag(run_day) OVER (PARTITION BY test_suite ORDER BY run_day) AS previous_day
    FROM (SELECT DISTINCT test_suite, run_day FROM (${dated_rows}))
), compared AS (
    SELECT d.test_suite, d.run_day, signature, previous_day,
           count(*) FILTER (e.run_day = d.run_day) AS events,
           count(*) FILTER (e.run_day = previous_day) AS previous_events
    FROM days d
    JOIN (${dated_events}) e ON e.test_suite = d.test_suite AND e.run_day BETWEEN previous_day AND d.run_day
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_events = 0 THEN 'new' WHEN events = 0 THEN 'gone'
               WHEN events > previous_events THEN 'up' WHEN events < previous_events THEN 'down'
               ELSE 'same' END AS change_kind
FROM compared
