SELECT row_id, signature, test_suite, message_pos, message_raw, is_failed, is_unstable
FROM (${events})
