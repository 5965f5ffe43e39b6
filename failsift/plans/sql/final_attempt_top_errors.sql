WITH judged AS (
    SELECT row_id, build_id IS NULL OR test_name IS NULL OR 1 = row_number() OVER (
               PARTITION BY build_id, test_suite, test_name ORDER BY attempt DESC NULLS LAST, row_id DESC
           ) AS is_final
    FROM test_executions
), counts AS (
    SELECT test_suite, signature, count(*) FILTER (is_final) AS final_events, count(*) AS all_events
    FROM (${events}) JOIN judged USING (row_id)
    GROUP BY ALL
)
SELECT test_suite,
       row_number() OVER (PARTITION BY test_suite ORDER BY final_events DESC, signature)::INT AS error_rank,
       signature, final_events, all_events
FROM counts
WHERE final_events > 0
QUALIFY error_rank <= 5
