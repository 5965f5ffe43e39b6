WITH traces AS (
    SELECT *, regexp_extract_all(message_raw, '\(([^\s():]+\.[A-Za-z]+:[0-9]{1,9})(:[0-9]+)?\)', 1) AS frames
    FROM (${failure_messages})
), mentions AS (
    SELECT test_suite, depth, split_part(frame, ':', 1) AS source_file, split_part(frame, ':', 2)::INT AS line
    FROM (SELECT row_id, message_pos, test_suite, unnest(frames) AS frame, generate_subscripts(frames, 1) AS depth
          FROM traces)
    QUALIFY row_number() OVER (PARTITION BY row_id, message_pos, source_file ORDER BY depth) = 1
)
SELECT source_file, count(*) AS messages, count(*) FILTER (depth = 1) AS innermost,
       count(DISTINCT test_suite) AS suites, first(line ORDER BY frequency DESC, line) AS top_line
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, line) AS frequency FROM mentions)
GROUP BY ALL
