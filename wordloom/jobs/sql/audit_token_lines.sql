WITH gaps AS (
    SELECT *, pos - lag(pos) OVER (PARTITION BY seq_id ORDER BY pos) - 1 AS gap FROM lines
), sizes AS (
    SELECT seq_id, count(*) AS n_rows FROM token_lines GROUP BY seq_id
)
SELECT seq_id, n_rows, count(*) AS n_lines, min(pos) AS first_pos, max(pos) AS last_pos,
       coalesce(sum(gap), 0)::BIGINT AS n_missing, count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (token = '') AS n_empty
FROM gaps JOIN sizes USING (seq_id) GROUP BY seq_id, n_rows
