regexp_matches(message_raw, '[^\t-\r\x1c-\x20\x85\p{Z}]')
