WITH required(entity, names) AS (VALUES
    ('users', 'email password_hash role_code name balance created_at'),
    ('nodes', 'node_code provider_email status_code created_at cpu_cores ram_gb disk_gb'),
    ('nodes', 'price_cpu_hour price_gpu_hour price_ram_gb_hour'),
    ('tasks', 'task_ref buyer_email status_code created_at total_cost'),
    ('tasks', 'solver_type parameters_json docker_image estimated_cost'),
    ('jobs', 'job_ref task_ref status_code retry_count created_at'),
    ('job_metric', 'job_ref event_timestamp cpu_usage gpu_usage memory_usage'),
    ('job_log', 'job_ref event_ref event_timestamp message'),
    ('transaction', 'event_ref user_email event_code amount event_timestamp'),
    ('payout', 'event_ref provider_email event_code amount event_timestamp')
)
SELECT entity, column_name, count(DISTINCT line_id) AS checked,
       count(DISTINCT line_id) FILTER (json_extract_string(line, column_name) IS NULL) AS violations
FROM (SELECT entity, unnest(split(names, ' ')) AS column_name FROM required)
LEFT JOIN (${entity_lines}) USING (entity)
GROUP BY ALL
