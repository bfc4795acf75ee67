SELECT token, vector[:50] AS vector, n_lines
FROM (SELECT token, count(*) AS n_lines FROM lines GROUP BY token) JOIN lexicon USING (token)
