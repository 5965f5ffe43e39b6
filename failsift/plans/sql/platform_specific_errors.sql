WITH used AS (
    SELECT row_id, platform, count(*) OVER (PARTITION BY platform) AS platform_executions, count(*) OVER () AS total
    FROM test_executions JOIN (SELECT DISTINCT * FROM builds) USING (build_id)
    WHERE test_suite IS NOT NULL AND platform IS NOT NULL
), counts AS (
    SELECT signature, platform, count(*) AS events,
           sum(count(*)) OVER (PARTITION BY signature)::BIGINT AS all_events, platform_executions, total
    FROM (${events}) JOIN used USING (row_id)
    GROUP BY signature, platform, platform_executions, total
)
SELECT * EXCLUDE (total), (events / platform_executions) / (all_events / total) AS lift
FROM counts
WHERE events >= 3 AND events * total >= 2 * all_events * platform_executions
