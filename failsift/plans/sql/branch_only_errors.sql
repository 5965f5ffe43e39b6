WITH placed AS (SELECT * FROM (${events}) JOIN (SELECT DISTINCT * FROM builds) USING (build_id))
SELECT ci_job, branch, test_suite, signature,
       count(*) AS events, count(DISTINCT build_id) AS builds, min(build_id) AS first_build_id
FROM placed ANTI JOIN (FROM placed WHERE branch = 'main') USING (ci_job, test_suite, signature)
WHERE branch <> 'main'
GROUP BY ALL
