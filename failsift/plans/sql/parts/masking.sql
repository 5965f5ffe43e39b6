-- Every distinct message_raw of the relation texts, with its text after each masking step.
-- Word boundaries are ASCII-only in this dialect, so words are first wrapped in U+E000 and U+E001.
SELECT message_raw, s11 AS signature,
       list_transform([message_raw, s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11],
                      lambda step: regexp_replace(step, '[\x{E000}\x{E001}]', '', 'g')) AS steps
FROM (
    SELECT message_raw,
           regexp_replace(lower(message_raw), '[\p{L}\p{Nd}_]+', chr(57344) || '\0' || chr(57345), 'g') AS s1
    FROM (SELECT DISTINCT message_raw FROM texts WHERE message_raw IS NOT NULL)
),
LATERAL (SELECT regexp_replace(s1,
    '\x{E000}project\x{E001}?[\t-\r\x1c-\x20\x85\p{Z}]*[:=]?[\t-\r\x1c-\x20\x85\p{Z}]*'
    || '("[^"]+"|''[^'']+''|\x{E000}?[a-z0-9]([\x{E000}\x{E001}]?[\p{L}\p{Nd}_.-]){2,}\x{E001}?)',
    'project <project>', 'g') AS s2),
LATERAL (SELECT regexp_replace(s2, '\x{E000}e2e_[a-z0-9_]{4,}\x{E001}', '<project>', 'g') AS s3),
LATERAL (SELECT regexp_replace(s3,
    '\x{E000}project\x{E001}[\t-\r\x1c-\x20\x85\p{Z}]+\x{E000}[a-z0-9_]{4,}\x{E001}',
    'project <project>', 'g') AS s4),
LATERAL (SELECT regexp_replace(s4,
    '\x{E000}[0-9a-f]{8}\x{E001}-\x{E000}[0-9a-f]{4}\x{E001}-\x{E000}[1-5][0-9a-f]{3}\x{E001}'
    || '-\x{E000}[89ab][0-9a-f]{3}\x{E001}-\x{E000}[0-9a-f]{12}\x{E001}',
    '<uuid>', 'g') AS s5),
LATERAL (SELECT regexp_replace(s5,
    '\x{E000}\p{Nd}{1,3}\x{E001}(\.\x{E000}\p{Nd}{1,3}\x{E001}){3}', '<ip>', 'g') AS s6),
LATERAL (SELECT regexp_replace(s6, '\x{E000}\p{Nd}+\x{E001}', '<num>', 'g') AS s7),
LATERAL (SELECT regexp_replace(regexp_replace(s7, '\x{E000}[0-9a-f]{8,}\x{E001}', '<hex>', 'g'),
    '[\x{E000}\x{E001}]', '', 'g') AS s8),
LATERAL (SELECT regexp_replace(s8, '"[^"\n]{4,}"|''[^''\n]{4,}''', '<str>', 'g') AS s9),
LATERAL (SELECT replace(s9, '\\', '\') AS s10),
LATERAL (SELECT trim(regexp_replace(s10, '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'), ' ') AS s11)
