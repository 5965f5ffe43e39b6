WITH results AS (${log_results})
SELECT test_suite, all_events AS other_events,
       failed_rows AS other_failed_tests, unstable_rows AS other_unstable_tests
FROM (${ranked_errors})
