WITH joined AS (
    SELECT prompt_id, count(word)::INT AS n_words, count(vector)::INT AS n_known,
           flatten(list(vector ORDER BY pos)) AS all_values, coalesce(sum(width), 0) <> 50 AS fallback
    FROM texts LEFT JOIN words USING (prompt_id) LEFT JOIN lexicon ON token = word GROUP BY prompt_id
)
SELECT prompt_id, n_words, n_known,
       if(fallback, [0::DOUBLE FOR i IN range(50)], all_values) AS vector, fallback
FROM joined
