WITH stemmed AS (
    SELECT *, regexp_replace(signature, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS stem,
           count(*) OVER (PARTITION BY signature) AS frequency
    FROM (${events})
)
SELECT stem, count(DISTINCT signature) AS signatures, count(*) AS events, count(DISTINCT test_suite) AS suites,
       first(signature ORDER BY frequency DESC, signature) AS top_signature, max(frequency) AS top_events
FROM stemmed
GROUP BY stem
HAVING signatures > 1
