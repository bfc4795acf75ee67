WITH slots AS (
    SELECT seq_id, start_pos, features_checksum, unnest(tokens) AS token, unnest(range(11)) AS slot
    FROM examples
)
SELECT seq_id, start_pos, list(token_id ORDER BY slot) FILTER (slot < 10) AS input_ids,
       list(token_id ORDER BY slot) FILTER (slot > 0) AS label_ids, features_checksum
FROM slots JOIN vocabulary USING (token) GROUP BY ALL
