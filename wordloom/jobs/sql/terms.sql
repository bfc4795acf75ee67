WITH lines AS (
    SELECT DISTINCT seq_id, pos, line, written_at,
           regexp_extract(coalesce(line, ''), '^[^ \t\n\x0B\f\r]*') AS token
    FROM token_lines
), deliveries AS (
    SELECT line_id, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS issued_at, line FROM embedding_lines
    UNION
    SELECT NULL, update_id, issued_at, line FROM embedding_updates
), itemized AS (
    SELECT *, split_part(line, chr(9), 1) AS token, rtrim(split_part(line, chr(9), 2), ',') AS field,
           [TRY_CAST(trim(item, ' ') AS DOUBLE) FOR item IN string_split(field, ',')] AS vector,
           list_position([
               regexp_full_match(item, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(TRY_CAST(trim(item, ' ') AS DOUBLE)), false)
               FOR item IN string_split(field, ',')
           ], false) - 1 AS bad_item
    FROM deliveries
), valid AS (
    SELECT * FROM itemized WHERE contains(line, chr(9)) AND bad_item IS NULL
), lexicon AS (
    SELECT token, vector, len(vector)::INT AS width FROM valid WHERE line_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY token)
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_id FROM lexicon
), winning_updates AS (
    SELECT token, vector, update_id, count(*) OVER (PARTITION BY token) AS n_updates
    FROM valid WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY issued_at DESC, update_id DESC) = 1
), encodings AS (
    SELECT slot, i, CASE WHEN i % 2 = 0 THEN sin(slot / pow(10000, 2 * i / 50))
                         ELSE cos(slot / pow(10000, 2 * (i - 1) / 50)) END AS pe
    FROM range(16) slots(slot), range(50) dims(i)
), encoded AS (
    SELECT token, slot, i, pe, vector[i + 1] + pe AS value FROM lexicon JOIN encodings ON i < width
), slot_sums AS (
    SELECT token, slot, sum((50 * slot + i + 1) * value) AS by_row,
           sum((10 * i + slot + 1) * value) AS by_column
    FROM encoded GROUP BY ALL
), window_slots AS (
    SELECT seq_id, pos - slot AS start_pos, slot, token, written_at, width
    FROM lines LEFT JOIN lexicon USING (token), range(10) slots(slot)
    QUALIFY count(*) OVER (PARTITION BY seq_id, start_pos) = 10
), windows AS (
    SELECT seq_id, start_pos, list(token ORDER BY slot) AS tokens, max(written_at) AS written_at,
           count(width) = 10 AS is_complete, count(*) FILTER (width >= 50) = 10 AS is_wide,
           sum(by_row) / 500 AS checksum, sum(by_column) / 500 AS features_checksum
    FROM window_slots LEFT JOIN slot_sums USING (token, slot) GROUP BY seq_id, start_pos
), examples AS (
    SELECT windows.seq_id, start_pos, list_append(tokens, token) AS tokens, features_checksum,
           greatest(windows.written_at, lines.written_at) AS written_at
    FROM windows JOIN lines ON lines.seq_id = windows.seq_id AND pos = start_pos + 10
    JOIN lexicon USING (token) WHERE is_wide
), texts AS (
    SELECT DISTINCT prompt_id, prompt FROM prompts
), words AS (
    SELECT prompt_id, pos, word FROM (
        SELECT *, (generate_subscripts(string_split(prompt, ' '), 1) - 1)::INT AS pos,
               unnest(string_split(prompt, ' ')) AS word
        FROM texts
    )
    QUALIFY prompt = '' OR pos <= max(pos) FILTER (word <> '') OVER (PARTITION BY prompt_id)
), picks AS (
    SELECT prompt_id, step, min(class_index) AS class_index, arg_min(score, class_index) AS score,
           count(*)::INT AS n_tied
    FROM (
        SELECT * FROM (
            SELECT DISTINCT prompt_id, step, unnest(scores) AS score,
                   (generate_subscripts(scores, 1) - 1)::INT AS class_index
            FROM step_scores
        ) WHERE NOT isnan(score) QUALIFY score = max(score) OVER (PARTITION BY prompt_id, step)
    ) GROUP BY ALL
), counted_reports AS (
    SELECT *, count(*) OVER attempts - 1 AS n_retries,
           CASE WHEN isfinite(score) AND n_examples > 0 THEN n_examples END AS n_scored
    FROM (SELECT DISTINCT * FROM worker_reports)
    WINDOW attempts AS (PARTITION BY run_id, iteration, worker_no)
    QUALIFY report_id = max(report_id) OVER attempts
)
