WITH records AS (
    SELECT 0 AS record_no,
           ['Test Suite Name']
           || flatten([['Top ' || i || ' Error Message', 'Top ' || i || ' Occurrences',
                        'Top ' || i || ' Failed Count', 'Top ' || i || ' Unstable Count']
                       FOR i IN range(1, 6)])
           || ['Other Error Occurrences', 'Other Failed Tests', 'Other Unstable Tests'] AS cells
    UNION ALL
    SELECT row_number() OVER (ORDER BY top1_events::BIGINT DESC, test_suite), list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${failure_report}))
)
SELECT record_no,
       array_to_string(['"' || replace(cell, '"', '""') || '"' FOR cell IN cells], ',') AS record_text
FROM records
