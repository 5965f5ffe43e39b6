WITH issues AS (SELECT *, ${words} AS words FROM (${issues})),
errors AS (SELECT *, ${words} AS words FROM (${signature_counts})),
compared AS (
    SELECT test_suite, e.signature, issue_id, events, e.signature = i.signature AS is_exact,
           len(list_intersect(e.words, i.words)) AS shared, len(e.words) + len(i.words) - shared AS either
    FROM errors e JOIN issues i ON issue_suite IS NULL OR issue_suite = test_suite
)
SELECT test_suite, signature,
       first(issue_id ORDER BY shared / greatest(either, 1) DESC, issue_id) AS issue_id,
       max(shared / greatest(either, 1)) AS similarity, events
FROM compared
GROUP BY ALL
HAVING NOT bool_or(is_exact) AND bool_or(either > 0 AND 10 * shared >= 7 * either)
