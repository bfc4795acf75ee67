WITH pairs AS (
    SELECT token, regexp_extract(line[length(token) + 1:], '^[ \t\n\x0B\f\r]+\[([0-9]+)\]', 1)
               AS token_id, count(*) AS n_lines
    FROM lines WHERE token <> '' GROUP BY ALL
)
SELECT pairs.*, vector, pairs.token IN (SELECT token FROM lexicon) AS known_by_word
FROM pairs JOIN lexicon ON lexicon.token = token_id WHERE token_id <> ''
