WITH hits AS (
    SELECT token, count(*) OVER (PARTITION BY seq_id, start_pos) = 1 AS is_alone
    FROM (SELECT DISTINCT seq_id, start_pos, token FROM window_slots WHERE width IS NULL)
), occurrences AS (
    SELECT token, count(*) AS n_lines, count(DISTINCT seq_id) AS n_sequences
    FROM lines ANTI JOIN lexicon USING (token) GROUP BY token
)
SELECT occurrences.*, count(is_alone) AS n_windows_hit,
       count(*) FILTER (is_alone) AS n_windows_regained
FROM occurrences LEFT JOIN hits USING (token) GROUP BY ALL
