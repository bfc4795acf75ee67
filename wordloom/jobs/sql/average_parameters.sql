SELECT run_id, iteration, tensor, row_no, col_no, count(*) AS n_workers,
       avg(weight::DOUBLE) AS weight, avg(adam_m::DOUBLE) AS adam_m, avg(adam_v::DOUBLE) AS adam_v,
       sum(weight::DOUBLE * n_examples) FILTER (n_examples > 0)
           / sum(n_examples) FILTER (n_examples > 0) AS weighted_weight
FROM (SELECT DISTINCT * FROM worker_replicas) GROUP BY ALL
