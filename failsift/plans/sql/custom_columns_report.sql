WITH results AS (
    SELECT '' AS scope, row_number() OVER (ORDER BY result_id) AS row_id,
           test_group AS test_suite, verdict AS execution_result,
           [step_error, setup_error, teardown_error, exit_code::VARCHAR] AS messages
    FROM rig_results
)
SELECT test_suite, ${first_five_blocks},
       coalesce(message[6], '') AS top6_message, coalesce(events[6], 0) AS top6_events,
       coalesce(failed[6], 0) AS top6_failed_tests, coalesce(unstable[6], 0) AS top6_unstable_tests,
       coalesce(message[7], '') AS top7_message, coalesce(events[7], 0) AS top7_events,
       coalesce(failed[7], 0) AS top7_failed_tests, coalesce(unstable[7], 0) AS top7_unstable_tests,
       coalesce(message[8], '') AS top8_message, coalesce(events[8], 0) AS top8_events,
       coalesce(failed[8], 0) AS top8_failed_tests, coalesce(unstable[8], 0) AS top8_unstable_tests,
       coalesce(message[9], '') AS top9_message, coalesce(events[9], 0) AS top9_events,
       coalesce(failed[9], 0) AS top9_failed_tests, coalesce(unstable[9], 0) AS top9_unstable_tests,
       coalesce(message[10], '') AS top10_message, coalesce(events[10], 0) AS top10_events,
       coalesce(failed[10], 0) AS top10_failed_tests, coalesce(unstable[10], 0) AS top10_unstable_tests,
       (all_events - list_sum(events[:10]))::BIGINT AS other_events,
       greatest(failed_rows - list_sum(failed[:10]), 0)::BIGINT AS other_failed_tests,
       greatest(unstable_rows - list_sum(unstable[:10]), 0)::BIGINT AS other_unstable_tests
FROM (${ranked_errors})
