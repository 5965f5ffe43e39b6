SELECT test_suite, (row_number() OVER ranking)::INT AS error_rank, signature, events,
       (sum(events) OVER ranking)::BIGINT AS cumulative_events,
       sum(events) OVER ranking / sum(events) OVER suite AS cumulative_share
FROM (${signature_counts})
WINDOW suite AS (PARTITION BY test_suite),
       ranking AS (PARTITION BY test_suite ORDER BY events DESC, signature)
QUALIFY 5 * (cumulative_events - events) < 4 * sum(events) OVER suite
