SELECT scope, test_suite, ${first_five_blocks},
       (all_events - list_sum(events[:5]))::BIGINT AS other_events,
       greatest(failed_rows - list_sum(failed[:5]), 0)::BIGINT AS other_failed_tests,
       greatest(unstable_rows - list_sum(unstable[:5]), 0)::BIGINT AS other_unstable_tests
FROM (${ranked_errors})
