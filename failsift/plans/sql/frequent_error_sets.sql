WITH held AS (
    SELECT DISTINCT build_id, test_suite, signature FROM (${events}) WHERE build_id IS NOT NULL
), pairs AS (
    SELECT build_id, test_suite, a.signature AS signature_a, b.signature AS signature_b
    FROM held a JOIN held b USING (build_id, test_suite)
    WHERE a.signature < b.signature
), sets AS (
    SELECT signature_a, signature_b, NULL::VARCHAR AS signature_c FROM pairs
    UNION ALL
    SELECT signature_a, signature_b, signature
    FROM pairs JOIN held USING (build_id, test_suite)
    WHERE signature_b < signature
)
SELECT *, count(*) AS suite_runs,
       count(*) / (SELECT count(DISTINCT (build_id, test_suite)) FROM held) AS support
FROM sets
GROUP BY signature_a, signature_b, signature_c
HAVING count(*) >= 5
