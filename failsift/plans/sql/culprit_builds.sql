WITH RECURSIVE errors AS (
    SELECT DISTINCT build_id, test_suite, signature FROM (${events}) WHERE build_id IS NOT NULL
), walks AS (
    SELECT *, build_id AS reached, 0::BIGINT AS distance FROM errors
    UNION
    SELECT w.build_id, w.test_suite, w.signature, b.parent_build_id, distance + 1
    FROM walks w
    JOIN builds b ON b.build_id = reached AND b.parent_build_id < reached
    JOIN errors e ON e.build_id = b.parent_build_id AND e.test_suite = w.test_suite AND e.signature = w.signature
)
SELECT build_id, test_suite, signature, min(reached) AS origin_build_id, max(distance) AS distance
FROM walks
GROUP BY ALL
