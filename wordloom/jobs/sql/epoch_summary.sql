SELECT run_id, epoch, count(DISTINCT iteration) AS n_rounds, sum(n_examples)::BIGINT AS n_examples,
       sum(n_retries)::BIGINT AS n_retries, sum(score * n_scored) / sum(n_scored) AS score,
       min(iteration) FILTER (NOT isfinite(score)) AS diverged_at,
       sum(n_examples) / (nullif(epoch_us(max(reported_at)) - epoch_us(min(reported_at)), 0) / 1e6)
           AS examples_per_second
FROM counted_reports GROUP BY run_id, epoch
