WITH ranked AS (
    SELECT run_day, test_suite,
           row_number() OVER (PARTITION BY run_day, test_suite ORDER BY count(*) DESC, signature)::INT AS error_rank,
           signature, count(*) AS events,
           sum(is_failed)::BIGINT AS failed_tests, sum(is_unstable)::BIGINT AS unstable_tests
    FROM (${dated_events})
    GROUP BY run_day, test_suite, signature
)
SELECT *, sum(if(error_rank > 5, events, 0)) OVER (PARTITION BY run_day, test_suite)::BIGINT AS other_events
FROM ranked
QUALIFY error_rank <= 5
