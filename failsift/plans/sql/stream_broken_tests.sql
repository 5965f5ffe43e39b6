WITH streaks AS (
    SELECT * FROM (${verdicts})
    QUALIFY place > max(if(is_failing, 0, place)) OVER (PARTITION BY test_suite, test_name)
)
SELECT test_suite, test_name, count(*) AS streak, min(finished_at) AS broken_since,
       last(row_id ORDER BY place) AS last_row_id,
       last(coalesce(nullif(signature_1, ''), nullif(signature_2, '')) ORDER BY place) AS last_signature
FROM streaks JOIN (${message_signatures}) USING (row_id)
GROUP BY ALL
