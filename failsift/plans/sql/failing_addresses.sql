WITH texts AS (${failure_messages}), mentions AS (
    SELECT row_id, test_suite, signature,
           regexp_replace(unnest(regexp_extract_all(
               regexp_replace(message_raw, '[\p{L}\p{Nd}_]+', chr(57344) || '\0' || chr(57345), 'g'),
               '\x{E000}\p{Nd}{1,3}\x{E001}(\.\x{E000}\p{Nd}{1,3}\x{E001}){3}'
           )), '[\x{E000}\x{E001}]', '', 'g') AS address
    FROM texts JOIN (${masking}) USING (message_raw)
)
SELECT address, count(*) AS mentions, count(DISTINCT row_id) AS executions, count(DISTINCT test_suite) AS suites,
       first(signature ORDER BY frequency DESC, signature) AS top_signature
FROM (SELECT *, count(*) OVER (PARTITION BY address, signature) AS frequency FROM mentions)
GROUP BY ALL
