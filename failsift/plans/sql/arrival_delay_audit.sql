SELECT agent, count(*) AS executions, count(*) - count(delay) AS undated,
       count(*) FILTER (delay > 24 * 3600) AS late, count(*) FILTER (delay < 0) AS ahead,
       min(delay) AS min_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT agent, (epoch_us(received_at) - epoch_us(finished_at)) / 1e6 AS delay FROM test_executions)
GROUP BY ALL
