SELECT token, count(*) AS n_lines, count(DISTINCT [value + 0 FOR value IN vector]) AS n_vectors,
       min(line_id) AS first_line_id, max(line_id) AS kept_line_id,
       arg_max(len(vector), line_id)::INT AS kept_width
FROM valid WHERE line_id IS NOT NULL GROUP BY token HAVING n_lines > 1
