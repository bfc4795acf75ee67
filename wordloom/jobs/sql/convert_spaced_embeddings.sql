WITH candidates AS (
    SELECT line_id, split_part(line, ' ', 1) AS token,
           regexp_extract_all(line[length(token) + 1:], '[^ ,]+') AS items
    FROM embedding_lines WHERE NOT contains(line, chr(9))
)
SELECT line_id, token, TRY_CAST(items AS DOUBLE[]) AS vector,
       token NOT IN (SELECT token FROM lexicon) AS is_new
FROM candidates
WHERE token <> '' AND len(items) = 50 AND len([
    item FOR item IN items
    IF regexp_full_match(item, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(item AS DOUBLE))
]) = 50
