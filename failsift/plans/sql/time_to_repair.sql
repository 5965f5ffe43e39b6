SELECT test_suite, count(*) AS breakages, count(*) - count(seconds) AS still_open,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(repaired_at) - epoch_us(broken_at)) / 1e6 AS seconds FROM (${breakages}))
GROUP BY ALL
