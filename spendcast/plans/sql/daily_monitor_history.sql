WITH logp AS (
  SELECT *, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS p,
         CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM prediction_log
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM logp), (SELECT MAX(d) FROM logp), INTERVAL 1 DAY)) AS DATE) AS run_day
)
SELECT run_day, customer_id,
       first(model_used ORDER BY logged_at, model_used NULLS LAST) AS model_type,
       AVG(p) AS mean_prediction, STDDEV_SAMP(p) AS std_prediction,
       MIN(p) AS min_prediction, MAX(p) AS max_prediction, COUNT(*) AS num_samples
FROM days JOIN logp ON logp.d <= days.run_day
GROUP BY run_day, customer_id
