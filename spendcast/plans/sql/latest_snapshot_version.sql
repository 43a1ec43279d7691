SELECT stage,
       arg_max(output, (created_at, output, manifest_file)) AS output,
       MAX(created_at) AS created_at,
       arg_max({'v': row_count}, (created_at, output, manifest_file)).v AS row_count,
       arg_max(columns, (created_at, output, manifest_file)) AS columns
FROM version_manifest GROUP BY stage
