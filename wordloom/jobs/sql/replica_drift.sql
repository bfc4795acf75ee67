WITH cells AS (
    SELECT *, if(isfinite(weight), weight::DOUBLE, NULL) AS finite
    FROM (SELECT DISTINCT * FROM worker_replicas)
), centres AS (
    SELECT run_id, iteration, tensor, row_no, col_no, avg(finite) AS centre,
           count(*) OVER (PARTITION BY run_id, iteration) AS n_in_round
    FROM cells GROUP BY run_id, iteration, tensor, row_no, col_no
)
SELECT run_id, iteration, worker_no, count(*) AS n_cells, max(n_in_round) - count(*) AS n_missing,
       count(*) - count(finite) AS n_broken, sqrt(avg(pow(finite - centre, 2))) AS rms_drift,
       max(abs(finite - centre)) AS max_drift
FROM cells JOIN centres USING (run_id, iteration, tensor, row_no, col_no) GROUP BY ALL
