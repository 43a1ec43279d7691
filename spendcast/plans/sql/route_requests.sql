WITH kept AS (
  SELECT *, CAST(regexp_extract(folder, '^([0-9]+)', 1) AS BIGINT) AS customer_id
  FROM model_sidecars
  WHERE regexp_full_match(folder, '[0-9]+(\.0)?')
    AND COALESCE(json_valid(metadata_json) AND try(json_type(metadata_json)) = 'OBJECT', FALSE)
),
latest AS (
  SELECT customer_id, arg_max({'v': model_file_exists}, (modified_at, path)).v AS model_file_exists
  FROM kept GROUP BY customer_id
)
SELECT r.request_id, r.customer_id,
       CASE WHEN l.model_file_exists THEN 'customer_' || CAST(r.customer_id AS VARCHAR) || '_model'
            ELSE 'global_model' END AS model_used
FROM score_requests r LEFT JOIN latest l USING (customer_id)
