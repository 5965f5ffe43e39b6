coalesce(message[1], '') AS top1_message, coalesce(events[1], 0) AS top1_events,
coalesce(failed[1], 0) AS top1_failed_tests, coalesce(unstable[1], 0) AS top1_unstable_tests,
coalesce(message[2], '') AS top2_message, coalesce(events[2], 0) AS top2_events,
coalesce(failed[2], 0) AS top2_failed_tests, coalesce(unstable[2], 0) AS top2_unstable_tests,
coalesce(message[3], '') AS top3_message, coalesce(events[3], 0) AS top3_events,
coalesce(failed[3], 0) AS top3_failed_tests, coalesce(unstable[3], 0) AS top3_unstable_tests,
coalesce(message[4], '') AS top4_message, coalesce(events[4], 0) AS top4_events,
coalesce(failed[4], 0) AS top4_failed_tests, coalesce(unstable[4], 0) AS top4_unstable_tests,
coalesce(message[5], '') AS top5_message, coalesce(events[5], 0) AS top5_events,
coalesce(failed[5], 0) AS top5_failed_tests, coalesce(unstable[5], 0) AS top5_unstable_tests
