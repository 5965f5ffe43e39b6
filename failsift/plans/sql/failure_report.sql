WITH results AS (${log_results})
SELECT * EXCLUDE (scope) FROM (${top_five_report})
