WITH kept AS (
  SELECT *, CAST(regexp_extract(folder, '^([0-9]+)', 1) AS BIGINT) AS customer_id
  FROM model_sidecars
  WHERE regexp_full_match(folder, '[0-9]+(\.0)?')
    AND COALESCE(json_valid(metadata_json) AND try(json_type(metadata_json)) = 'OBJECT', FALSE)
),
cur AS (
  SELECT customer_id, arg_max({'mse': mse}, k).mse AS mse, arg_max({'s': status}, k).s AS status, MAX(recorded_at) AS recorded_at
  FROM (SELECT *, (recorded_at, status, COALESCE(CASE WHEN isnan(mse) THEN NULL ELSE mse END, '-inf'::DOUBLE)) AS k
        FROM training_metrics)
  GROUP BY customer_id
),
trained AS (SELECT mse FROM cur WHERE status = 'trained' AND mse IS NOT NULL AND NOT isnan(mse)),
latest AS (
  SELECT customer_id, arg_max({'v': folder}, (modified_at, path)).v AS folder,
         arg_max({'v': metadata_json}, (modified_at, path)).v AS metadata_json,
         arg_max({'v': model_file_exists}, (modified_at, path)).v AS model_file_exists
  FROM kept GROUP BY customer_id
)
SELECT l.customer_id, l.folder, l.metadata_json ->> '$.model_path' AS model_path,
       CAST(json_extract(l.metadata_json, '$.features_used') AS VARCHAR[]) AS features_used,
       CASE WHEN l.model_file_exists THEN 'active' ELSE 'model_missing' END AS status,
       CASE WHEN isnan(c.mse) THEN NULL ELSE c.mse END AS mse,
       COALESCE(c.status, 'unknown') AS training_status
FROM latest l LEFT JOIN cur c USING (customer_id)
