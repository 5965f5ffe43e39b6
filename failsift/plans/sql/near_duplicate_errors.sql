WITH wordings AS (
    SELECT ${words} AS words, min(signature) AS signature
    FROM (SELECT DISTINCT signature FROM (${events}))
    GROUP BY 1
), listed AS (
    SELECT signature, len(words) AS size, unnest(words) AS word FROM wordings
)
SELECT a.signature AS signature_a, b.signature AS signature_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed a JOIN listed b ON a.word = b.word AND a.signature < b.signature
GROUP BY a.signature, b.signature, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
