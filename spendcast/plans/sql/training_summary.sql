WITH cur AS (
  SELECT customer_id, arg_max({'mse': mse}, k).mse AS mse, arg_max({'s': status}, k).s AS status, MAX(recorded_at) AS recorded_at
  FROM (SELECT *, (recorded_at, status, COALESCE(CASE WHEN isnan(mse) THEN NULL ELSE mse END, '-inf'::DOUBLE)) AS k
        FROM training_metrics)
  GROUP BY customer_id
),
trained AS (SELECT mse FROM cur WHERE status = 'trained' AND mse IS NOT NULL AND NOT isnan(mse))
SELECT COUNT(*) AS n_customers, COUNT(*) FILTER (WHERE status = 'trained') AS n_trained,
       COUNT(*) FILTER (WHERE status <> 'trained') AS n_skipped,
       COUNT(*) FILTER (WHERE status = 'not_enough_data') AS n_not_enough_data,
       COUNT(*) FILTER (WHERE starts_with(status, 'error:')) AS n_error
FROM cur
