SELECT test_suite, test_name, finished_at AS broken_at,
       min(if(is_failing, NULL, finished_at))
           OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired_at
FROM (${verdicts})
WINDOW history AS (PARTITION BY test_suite, test_name ORDER BY place)
QUALIFY is_failing AND NOT lag(is_failing, 1, false) OVER history
