SELECT DISTINCT line_id, canonical_json IS NOT NULL AS is_valid, canonical_json,
       md5(solver_type || '|' || docker_image || '|' || canonical_json) AS workload_nk
FROM feed_tasks LEFT JOIN (${json_normal_forms}) ON doc = parameters_json
