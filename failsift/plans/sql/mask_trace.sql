WITH texts AS (${failure_messages})
SELECT row_id, message_pos, step_no, step_name, steps[step_no + 1] AS text
FROM texts JOIN (${masking}) USING (message_raw)
JOIN (${step_names}) ON step_no = 0 OR steps[step_no + 1] <> steps[step_no]
