SELECT prompt_id, step, class_index, score, coalesce(n_tied, 0) AS n_tied
FROM (SELECT DISTINCT prompt_id, step FROM step_scores) LEFT JOIN picks USING (prompt_id, step)
