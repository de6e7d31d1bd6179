-- Named subqueries, to follow a WITH: for each key its stored values (old) and those of its winning line (new).
${judged_lines}, user_pairs AS (
    FROM (SELECT email, struct_pack(password_hash, role_code, name, organization, balance, created_at) AS old
          FROM oltp_users)
    FULL JOIN (
        SELECT email, last(struct_pack(password_hash, role_code, name, organization, balance, created_at)
                           ORDER BY batch_ts, line_id) AS new
        FROM user_lines WHERE reason IS NULL GROUP BY email
    ) USING (email)
), node_pairs AS (
    FROM (SELECT node_code,
                 struct_pack(provider_email := email, status_code, n.created_at, cpu_cores, ram_gb, gpu_model,
                             gpu_vram_gb, disk_gb, price_cpu_hour, price_gpu_hour, price_ram_gb_hour) AS old
          FROM oltp_nodes n LEFT JOIN oltp_users ON user_id = provider_user_id)
    FULL JOIN (
        SELECT node_code, last(struct_pack(provider_email, status_code, created_at, cpu_cores, ram_gb, gpu_model,
                                           gpu_vram_gb, disk_gb, price_cpu_hour, price_gpu_hour, price_ram_gb_hour)
                               ORDER BY batch_ts, line_id) AS new
        FROM node_lines WHERE reason IS NULL GROUP BY node_code
    ) USING (node_code)
), task_pairs AS (
    FROM (SELECT task_ref, struct_pack(buyer_email := email, status_code, t.created_at, total_cost, solver_type,
                                       parameters_json, docker_image, estimated_cost) AS old
          FROM oltp_tasks t LEFT JOIN oltp_users USING (user_id))
    FULL JOIN (
        SELECT task_ref, last(struct_pack(buyer_email, status_code, created_at, total_cost, solver_type,
                                          parameters_json, docker_image, estimated_cost)
                              ORDER BY batch_ts, line_id) AS new
        FROM task_lines WHERE reason IS NULL GROUP BY task_ref
    ) USING (task_ref)
), job_pairs AS (
    FROM (SELECT job_ref,
                 struct_pack(task_ref, node_code, j.status_code, retry_count, j.created_at, started_at, finished_at) AS old
          FROM oltp_jobs j LEFT JOIN oltp_tasks USING (task_id) LEFT JOIN oltp_nodes USING (node_id))
    FULL JOIN (
        SELECT job_ref, last(struct_pack(task_ref, node_code, status_code, retry_count, created_at, started_at, finished_at)
                             ORDER BY batch_ts, line_id) AS new
        FROM job_lines WHERE reason IS NULL GROUP BY job_ref
    ) USING (job_ref)
), result_pairs AS (
    FROM (SELECT job_ref, struct_pack(output_path, checksum, result_created_at) AS old
          FROM oltp_jobs WHERE coalesce(output_path, checksum, result_created_at::varchar) IS NOT NULL)
    FULL JOIN (
        SELECT job_ref, last(struct_pack(output_path, checksum, result_created_at := coalesce(finished_at, created_at))
                             ORDER BY batch_ts, line_id) AS new
        FROM job_lines WHERE reason IS NULL AND output_path <> '' AND checksum <> '' GROUP BY job_ref
    ) USING (job_ref)
), validation_pairs AS (
    FROM (SELECT job_ref, struct_pack(validation_status_code, validation_reason, validation_created_at) AS old
          FROM oltp_jobs
          WHERE coalesce(validation_status_code, validation_reason, validation_created_at::varchar) IS NOT NULL)
    FULL JOIN (
        SELECT job_ref, last(struct_pack(validation_status_code, validation_reason := nullif(validation_reason, ''),
                                         validation_created_at := coalesce(finished_at, created_at))
                             ORDER BY batch_ts, line_id) AS new
        FROM job_lines WHERE reason IS NULL AND validation_status_code IN ('valid', 'invalid') GROUP BY job_ref
    ) USING (job_ref)
), cost_pairs AS (
    FROM (SELECT job_ref, struct_pack(cpu_cost, gpu_cost, total_cost) AS old
          FROM oltp_jobs WHERE coalesce(cpu_cost, gpu_cost, total_cost) IS NOT NULL)
    FULL JOIN (
        SELECT job_ref, last(struct_pack(cpu_cost, gpu_cost, total_cost) ORDER BY batch_ts, line_id) AS new
        FROM job_lines WHERE reason IS NULL AND cpu_cost >= 0 AND gpu_cost >= 0 AND total_cost >= 0 GROUP BY job_ref
    ) USING (job_ref)
), metric_pairs AS (
    FROM (SELECT job_ref, metric_timestamp, struct_pack(cpu_usage, gpu_usage, memory_usage) AS old
          FROM oltp_metrics JOIN oltp_jobs USING (job_id))
    FULL JOIN (
        SELECT job_ref, event_timestamp AS metric_timestamp,
               last(struct_pack(cpu_usage, gpu_usage, memory_usage) ORDER BY batch_ts, line_id) AS new
        FROM event_lines WHERE reason IS NULL AND record_type = 'job_metric' GROUP BY ALL
    ) USING (job_ref, metric_timestamp)
), ledger_pairs AS (
    FROM (SELECT record_type, event_ref, struct_pack(email, event_code, amount, l.created_at) AS old
          FROM oltp_ledger l LEFT JOIN oltp_users USING (user_id))
    FULL JOIN (
        SELECT record_type, event_ref,
               last(struct_pack(email, event_code, amount, created_at := event_timestamp)
                    ORDER BY batch_ts, line_id) AS new
        FROM event_lines WHERE reason IS NULL AND record_type IN ('transaction', 'payout') GROUP BY ALL
    ) USING (record_type, event_ref)
)
