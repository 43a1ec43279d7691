WITH logp AS (
  SELECT *, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS p,
         CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM prediction_log
),
stats AS (
SELECT customer_id,
       first(model_used ORDER BY logged_at, model_used NULLS LAST) AS model_type,
       AVG(p) AS mean_prediction, STDDEV_SAMP(p) AS std_prediction,
       MIN(p) AS min_prediction, MAX(p) AS max_prediction, COUNT(*) AS num_samples
FROM logp GROUP BY customer_id
)
SELECT customer_id, 'volatility' AS alert_type, std_prediction AS value,
       printf('customer %d: prediction deviation %.2f exceeds %.2f', customer_id, std_prediction, 500.0) AS message
FROM stats WHERE std_prediction > 500
UNION ALL
SELECT customer_id, 'suspicious_mean', mean_prediction,
       printf('customer %d: mean prediction %.2f outside [%.2f, %.2f]', customer_id, mean_prediction, 0.0, 3000.0)
FROM stats WHERE mean_prediction > 3000 OR mean_prediction < 0
