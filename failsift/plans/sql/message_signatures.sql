WITH texts AS (${log_messages})
SELECT row_id,
       coalesce(max(signature) FILTER (message_pos = 1), '') AS signature_1,
       coalesce(max(signature) FILTER (message_pos = 2), '') AS signature_2
FROM texts LEFT JOIN (${masking}) USING (message_raw)
GROUP BY row_id
