SELECT token, count(*) AS n_lines, row_number() OVER by_frequency - 1 AS token_rank,
       sum(count(*)) OVER by_frequency / (SELECT count(*) FROM lines) AS covered_share
FROM lines JOIN lexicon USING (token) GROUP BY token
WINDOW by_frequency AS (ORDER BY count(*) DESC, token)
