WITH parsed AS (
  SELECT log_file, logged_at, customer_id,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
         model_used, parse_ok,
         CASE WHEN parse_ok AND try(json_type(features, '$.day_of_week')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.day_of_week')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.day_of_week')) AS DOUBLE) END AS feat_day_of_week,
         CASE WHEN parse_ok AND try(json_type(features, '$.week_of_year')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.week_of_year')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.week_of_year')) AS DOUBLE) END AS feat_week_of_year,
         CASE WHEN parse_ok AND try(json_type(features, '$.month')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.month')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.month')) AS DOUBLE) END AS feat_month,
         CASE WHEN parse_ok AND try(json_type(features, '$.avg_target')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.avg_target')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.avg_target')) AS DOUBLE) END AS feat_avg_target,
         CASE WHEN parse_ok AND try(json_type(features, '$.max_target')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.max_target')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.max_target')) AS DOUBLE) END AS feat_max_target,
         CASE WHEN parse_ok AND try(json_type(features, '$.min_target')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.min_target')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.min_target')) AS DOUBLE) END AS feat_min_target,
         CASE WHEN parse_ok AND try(json_type(features, '$.count_records')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.count_records')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.count_records')) AS DOUBLE) END AS feat_count_records,
         CASE WHEN parse_ok AND try(json_type(features, '$.lag_1')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.lag_1')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.lag_1')) AS DOUBLE) END AS feat_lag_1,
         CASE WHEN parse_ok AND try(json_type(features, '$.rolling_3_mean')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.rolling_3_mean')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.rolling_3_mean')) AS DOUBLE) END AS feat_rolling_3_mean,
         CASE WHEN parse_ok AND try(json_type(features, '$.feat1_x_feat2')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND NOT isnan(CAST(try(json_extract(features, '$.feat1_x_feat2')) AS DOUBLE))
              THEN CAST(try(json_extract(features, '$.feat1_x_feat2')) AS DOUBLE) END AS feat_feat1_x_feat2
  FROM (SELECT *, COALESCE(json_valid(features) AND try(json_type(features)) = 'OBJECT', FALSE) AS parse_ok
        FROM prediction_log)
),
long AS (
  SELECT logged_at, 'customer_id' AS feature, CAST(customer_id AS DOUBLE) AS v FROM parsed
  UNION ALL SELECT logged_at, 'prediction', prediction FROM parsed
  UNION ALL SELECT logged_at, 'feat_day_of_week', feat_day_of_week FROM parsed
  UNION ALL SELECT logged_at, 'feat_week_of_year', feat_week_of_year FROM parsed
  UNION ALL SELECT logged_at, 'feat_month', feat_month FROM parsed
  UNION ALL SELECT logged_at, 'feat_avg_target', feat_avg_target FROM parsed
  UNION ALL SELECT logged_at, 'feat_max_target', feat_max_target FROM parsed
  UNION ALL SELECT logged_at, 'feat_min_target', feat_min_target FROM parsed
  UNION ALL SELECT logged_at, 'feat_count_records', feat_count_records FROM parsed
  UNION ALL SELECT logged_at, 'feat_lag_1', feat_lag_1 FROM parsed
  UNION ALL SELECT logged_at, 'feat_rolling_3_mean', feat_rolling_3_mean FROM parsed
  UNION ALL SELECT logged_at, 'feat_feat1_x_feat2', feat_feat1_x_feat2 FROM parsed
),
longd AS (SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS d, feature, v FROM long),
days AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM longd), (SELECT MAX(d) FROM longd), INTERVAL 1 DAY)) AS DATE) AS run_day
),
means AS (
  SELECT run_day, feature, AVG(v) AS mean
  FROM days JOIN longd ON longd.d <= days.run_day
  GROUP BY run_day, feature
),
pairs AS (
  SELECT c.run_day, c.feature, p.mean AS previous_mean, c.mean AS current_mean
  FROM means c JOIN means p ON p.feature = c.feature AND p.run_day = c.run_day - INTERVAL 1 DAY
  WHERE p.mean IS NOT NULL AND c.mean IS NOT NULL
)
SELECT run_day, feature, previous_mean, current_mean,
       abs(current_mean - previous_mean) / (previous_mean + 0.00001) AS drift_score,
       'DRIFT DETECTED' AS status
FROM pairs WHERE abs(current_mean - previous_mean) / (previous_mean + 0.00001) > 0.30
