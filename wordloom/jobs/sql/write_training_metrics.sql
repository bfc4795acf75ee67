SELECT run_id, iteration, arg_max(epoch, report_id) AS epoch, count(*) AS n_workers,
       sum(n_examples)::BIGINT AS n_examples, sum(score * n_scored) / sum(n_scored) AS score,
       count(*) FILTER (NOT isfinite(score)) AS n_diverged,
       arg_max(learning_rate, report_id) AS learning_rate,
       coalesce(array_to_string(arg_max(params_shape, report_id), ','), '') AS params_shape
FROM counted_reports GROUP BY run_id, iteration
