WITH cur AS (
  SELECT customer_id, arg_max({'mse': mse}, k).mse AS mse, arg_max({'s': status}, k).s AS status, MAX(recorded_at) AS recorded_at
  FROM (SELECT *, (recorded_at, status, COALESCE(CASE WHEN isnan(mse) THEN NULL ELSE mse END, '-inf'::DOUBLE)) AS k
        FROM training_metrics)
  GROUP BY customer_id
),
trained AS (SELECT mse FROM cur WHERE status = 'trained' AND mse IS NOT NULL AND NOT isnan(mse))
SELECT band, CASE WHEN band IS NOT NULL THEN pow(10.0, band) END AS lower, COUNT(*) AS n_customers,
       COUNT(*) / (SELECT COUNT(*) FROM trained) AS share
FROM (SELECT CASE WHEN mse > 0 THEN CAST(floor(log10(mse)) AS INTEGER) END AS band FROM trained)
GROUP BY band
