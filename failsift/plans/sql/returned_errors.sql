WITH sightings AS (
    SELECT test_suite, signature, run_day AS return_day, count(*) AS events,
           lag(run_day) OVER (PARTITION BY test_suite, signature ORDER BY run_day) AS last_seen_day
    FROM (${dated_events})
    GROUP BY test_suite, signature, run_day
)
SELECT test_suite, signature, return_day, last_seen_day, count(*) AS quiet_run_days, events
FROM sightings JOIN (SELECT DISTINCT test_suite, run_day FROM (${dated_rows})) USING (test_suite)
WHERE return_day - last_seen_day > 14 AND run_day > last_seen_day AND run_day < return_day
GROUP BY ALL
