SELECT test_suite, signature,
       first_value(signature) OVER (bag ORDER BY events DESC, signature) AS lead_signature,
       events, (sum(events) OVER bag)::BIGINT AS group_events
FROM (${signature_counts})
WINDOW bag AS (PARTITION BY test_suite, list_sort(string_split(signature, ' ')))
QUALIFY count(*) OVER bag > 1
