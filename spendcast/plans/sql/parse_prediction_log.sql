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
)
SELECT * FROM parsed
