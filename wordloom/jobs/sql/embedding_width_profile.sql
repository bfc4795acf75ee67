SELECT width, count(DISTINCT token) AS n_keys, count(pos) AS n_lines,
       CASE WHEN width < 50 THEN 'narrow' WHEN width = 50 THEN 'exact' ELSE 'wide' END AS fit
FROM lexicon LEFT JOIN lines USING (token) GROUP BY width
