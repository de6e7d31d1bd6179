SELECT strftime(created_at, '%Y%m%d')::int AS date_key, buyer_email, effective_from AS buyer_from,
       md5(concat_ws('|', solver_type, docker_image, parameters_json)) AS workload_nk, status_code,
       count(*) AS tasks_created_count, sum(job_count)::bigint AS jobs_requested_count,
       sum(estimated_cost) AS total_estimated_cost, sum(total_cost) AS total_actual_cost,
       count(*) FILTER (status_code = 'completed') AS completed_tasks_count,
       count(*) FILTER (status_code = 'failed') AS failed_tasks_count
FROM (${extract_tasks})
JOIN user_history ON user_nk = buyer_email AND effective_from <= created_at AND created_at < effective_to
WHERE status_code IN ('created', 'running', 'completed', 'failed')
GROUP BY ALL
