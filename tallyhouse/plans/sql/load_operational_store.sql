WITH ${merge_pairs}, keys AS (
    SELECT 'users' AS table_name, old IS NOT NULL AS stored, new IS NOT NULL AS delivered,
           (old.password_hash, old.role_code, old.created_at) IS DISTINCT FROM
           (new.password_hash, new.role_code, new.created_at) AS differs
    FROM user_pairs
    UNION ALL SELECT 'profiles', old IS NOT NULL, new IS NOT NULL,
           (old.name, old.organization, old.balance) IS DISTINCT FROM (new.name, new.organization, new.balance)
    FROM user_pairs
    UNION ALL SELECT 'nodes', old IS NOT NULL, new IS NOT NULL,
           (old.provider_email, old.status_code, old.created_at) IS DISTINCT FROM
           (new.provider_email, new.status_code, new.created_at)
    FROM node_pairs
    UNION ALL SELECT 'node_specs', old IS NOT NULL, new IS NOT NULL,
           (old.cpu_cores, old.ram_gb, old.gpu_model, old.gpu_vram_gb, old.disk_gb) IS DISTINCT FROM
           (new.cpu_cores, new.ram_gb, new.gpu_model, new.gpu_vram_gb, new.disk_gb)
    FROM node_pairs
    UNION ALL SELECT 'node_pricing', old IS NOT NULL, new IS NOT NULL,
           (old.price_cpu_hour, old.price_gpu_hour, old.price_ram_gb_hour) IS DISTINCT FROM
           (new.price_cpu_hour, new.price_gpu_hour, new.price_ram_gb_hour)
    FROM node_pairs
    UNION ALL SELECT 'tasks', old IS NOT NULL, new IS NOT NULL,
           (old.buyer_email, old.status_code, old.total_cost, old.created_at) IS DISTINCT FROM
           (new.buyer_email, new.status_code, new.total_cost, new.created_at)
    FROM task_pairs
    UNION ALL SELECT 'task_configs', old IS NOT NULL, new IS NOT NULL,
           (old.solver_type, old.parameters_json, old.docker_image, old.estimated_cost) IS DISTINCT FROM
           (new.solver_type, new.parameters_json, new.docker_image, new.estimated_cost)
    FROM task_pairs
    UNION ALL SELECT 'jobs', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM job_pairs
    UNION ALL SELECT 'job_results', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM result_pairs
    UNION ALL SELECT 'validations', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM validation_pairs
    UNION ALL SELECT 'job_costs', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM cost_pairs
    UNION ALL SELECT 'job_metrics', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM metric_pairs
    UNION ALL SELECT 'job_metrics', true, false, false FROM oltp_metrics ANTI JOIN oltp_jobs USING (job_id)
    UNION ALL SELECT record_type || 's', old IS NOT NULL, new IS NOT NULL, old IS DISTINCT FROM new FROM ledger_pairs
    UNION ALL SELECT 'job_logs', false, true, true
    FROM event_lines WHERE reason IS NULL AND record_type = 'job_log' GROUP BY job_ref, log_sequence
)
SELECT table_name, count(*) FILTER (NOT stored) AS inserted, count(*) FILTER (stored AND delivered AND differs) AS updated,
       count(*) FILTER (stored AND delivered AND NOT differs) AS unchanged, count(stored) AS row_count
FROM (
    SELECT unnest(['users', 'profiles', 'nodes', 'node_specs', 'node_pricing', 'tasks', 'task_configs', 'jobs',
                   'job_results', 'validations', 'job_costs', 'job_metrics', 'job_logs', 'transactions', 'payouts'])
               AS table_name
)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
