WITH blocks AS (
    SELECT run_id, (10 * floor(iteration / 10))::BIGINT AS first_iteration,
           count(DISTINCT iteration) AS n_rounds, sum(score * n_scored) / sum(n_scored) AS score,
           sum(n_examples) AS n_examples
    FROM counted_reports GROUP BY ALL
)
SELECT run_id, first_iteration, n_rounds, score,
       lag(score IGNORE NULLS) OVER so_far AS previous_score, min(score) OVER so_far AS best_score,
       (sum(n_examples) OVER so_far)::BIGINT AS examples_seen
FROM blocks WINDOW so_far AS (PARTITION BY run_id ORDER BY first_iteration)
