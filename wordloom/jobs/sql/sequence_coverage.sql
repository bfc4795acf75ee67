WITH of_lines AS (
    SELECT seq_id, count(*) AS n_tokens, count(width) AS n_known,
           count(DISTINCT token) FILTER (width IS NULL) AS n_unknown_words
    FROM lines LEFT JOIN lexicon USING (token) GROUP BY seq_id
)
SELECT of_lines.*, count(windows.start_pos) AS n_windows, count(*) FILTER (is_complete) AS n_complete,
       count(examples.start_pos) AS n_examples, avg(is_complete::INT) AS complete_share
FROM of_lines LEFT JOIN windows USING (seq_id) LEFT JOIN examples USING (seq_id, start_pos)
GROUP BY ALL
