WITH events AS (${events}), pairs AS (
    SELECT a.signature AS first_signature, b.signature AS second_signature,
           count(*) AS executions, count(DISTINCT a.test_suite) AS suites
    FROM events a JOIN events b ON a.row_id = b.row_id AND a.message_pos < b.message_pos
    GROUP BY ALL
)
SELECT *, executions / sum(executions) OVER (PARTITION BY first_signature) AS confidence,
       confidence / (sum(executions) OVER (PARTITION BY second_signature) / sum(executions) OVER ()) AS lift
FROM pairs
QUALIFY executions >= 3
