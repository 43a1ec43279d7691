WITH cur AS (
  SELECT customer_id, arg_max({'mse': mse}, k).mse AS mse, arg_max({'s': status}, k).s AS status, MAX(recorded_at) AS recorded_at
  FROM (SELECT *, (recorded_at, status, COALESCE(CASE WHEN isnan(mse) THEN NULL ELSE mse END, '-inf'::DOUBLE)) AS k
        FROM training_metrics)
  GROUP BY customer_id
),
trained AS (SELECT mse FROM cur WHERE status = 'trained' AND mse IS NOT NULL AND NOT isnan(mse))
SELECT 742184.5620119626::DOUBLE AS global_mse, COUNT(*) AS n_trained, AVG(mse) AS mean_mse, MEDIAN(mse) AS median_mse,
       COUNT(*) FILTER (WHERE mse < 742184.5620119626::DOUBLE) AS n_better,
       COUNT(*) FILTER (WHERE mse > 742184.5620119626::DOUBLE) AS n_worse
FROM trained
