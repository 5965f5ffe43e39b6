WITH children AS (
    SELECT DISTINCT build_id, parent_build_id FROM builds WHERE parent_build_id IS NOT NULL
), runs AS (
    SELECT r.build_id, r.test_suite, list_distinct(list(signature)) AS errors
    FROM test_executions r LEFT JOIN (${events}) USING (row_id)
    GROUP BY ALL
), compared AS (
    SELECT c.build_id, own.test_suite,
           len([e FOR e IN own.errors IF NOT list_contains(parent.errors, e)]) AS introduced,
           len([e FOR e IN parent.errors IF NOT list_contains(own.errors, e)]) AS resolved,
           len([e FOR e IN own.errors IF list_contains(parent.errors, e)]) AS persisting
    FROM children c
    JOIN runs own ON own.build_id = c.build_id
    JOIN runs parent ON parent.build_id = c.parent_build_id AND parent.test_suite = own.test_suite
)
SELECT build_id, parent_build_id, count(test_suite) AS compared_suites,
       coalesce(sum(introduced), 0)::BIGINT AS introduced,
       coalesce(sum(resolved), 0)::BIGINT AS resolved,
       coalesce(sum(persisting), 0)::BIGINT AS persisting
FROM children LEFT JOIN compared USING (build_id)
GROUP BY ALL
