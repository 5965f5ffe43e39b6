WITH texts AS (${log_messages})
${events_of_messages}
