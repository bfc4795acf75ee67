WITH classes AS (
    SELECT token, row_number() OVER (ORDER BY class_no) - 1 AS place FROM model_vocab
), appended AS (
    SELECT prompt_id, step, token
    FROM picks JOIN classes ON place = class_index % (SELECT count(*) FROM classes)
    WINDOW earlier AS (
        PARTITION BY prompt_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier < 10 AND count(*) FILTER (token IN ('.', 'END')) OVER earlier = 0
)
SELECT prompt_id, concat(prompt, string_agg(' ' || token, '' ORDER BY step)) AS text,
       count(token)::INT AS n_generated,
       CASE WHEN arg_max(token, step) IN ('.', 'END') THEN 'stop_word'
            WHEN n_generated = 10 THEN 'limit' ELSE 'no_more_steps' END AS stop_reason
FROM texts LEFT JOIN appended USING (prompt_id) WHERE prompt IS NOT NULL GROUP BY prompt_id, prompt
