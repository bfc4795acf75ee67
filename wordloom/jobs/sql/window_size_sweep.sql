WITH islands AS (
    SELECT seq_id, pos, width IS NOT NULL AS is_known,
           pos - row_number() OVER (PARTITION BY seq_id ORDER BY pos) AS island,
           pos - row_number() OVER (PARTITION BY seq_id, is_known ORDER BY pos) AS known_island
    FROM lines LEFT JOIN lexicon USING (token)
), reaches AS (
    SELECT seq_id, pos, max(pos) OVER (PARTITION BY seq_id, island) - pos + 1 AS reach,
           if(is_known, max(pos) OVER (PARTITION BY seq_id, is_known, known_island) - pos + 1, 0)
               AS known_reach
    FROM islands
), choices AS (
    SELECT size::INT AS window_size, unnest([1, 2, 4, 8, 16]) AS step FROM range(2, 65) sizes(size)
)
SELECT window_size, step, count(pos) AS n_windows,
       count(*) FILTER (known_reach >= window_size) AS n_complete,
       count(DISTINCT seq_id) FILTER (known_reach >= window_size) AS n_sequences
FROM choices LEFT JOIN reaches ON reach >= window_size AND pos % step = 0 GROUP BY ALL
