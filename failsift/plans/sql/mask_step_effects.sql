WITH texts AS (${failure_messages}), stages AS (
    SELECT generate_subscripts(steps, 1) - 1 AS step_no,
           unnest(steps) AS text, unnest([message_raw] || steps[:11]) AS text_before
    FROM texts JOIN (${masking}) USING (message_raw)
)
SELECT named.step_no, step_name,
       count(*) FILTER (text <> text_before) AS changed_messages, count(DISTINCT text) AS distinct_texts
FROM (${step_names}) AS named LEFT JOIN stages USING (step_no)
GROUP BY ALL
