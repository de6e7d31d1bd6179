-- Each imported row as text, with whether it is valid, its two unique keys and its required parent.
WITH imported AS (
    SELECT table_name, id, r::varchar AS content,
           CASE table_name
               WHEN 'users' THEN email || password_hash IS NOT NULL AND created_at IS NOT NULL
                   AND role_code IN ('buyer', 'provider', 'admin')
               WHEN 'profiles' THEN name IS NOT NULL AND balance >= 0
               WHEN 'transactions' THEN transaction_ref || user_id || created_at IS NOT NULL AND amount > 0
                   AND transaction_type_code IN ('debit', 'credit')
               WHEN 'payouts' THEN payout_ref || provider_user_id || created_at IS NOT NULL AND amount > 0
                   AND payout_status_code IN ('pending', 'paid') END AS valid,
           id::varchar AS first_key,
           CASE table_name WHEN 'users' THEN email WHEN 'transactions' THEN transaction_ref WHEN 'payouts' THEN payout_ref END
               AS second_key,
           nullif('users', table_name) AS parent,
           CASE table_name WHEN 'transactions' THEN user_id WHEN 'payouts' THEN provider_user_id ELSE id END AS parent_id,
           NULL::bigint AS node
    FROM import_account_rows r WHERE table_name IN ('users', 'profiles', 'transactions', 'payouts')
    UNION ALL
    SELECT table_name, node_id, r::varchar,
           CASE table_name
               WHEN 'nodes' THEN node_code || provider_user_id || created_at IS NOT NULL
                   AND status_code IN ('online', 'offline', 'busy')
               WHEN 'node_specs' THEN cpu_cores > 0 AND ram_gb > 0 AND disk_gb > 0
               ELSE price_cpu_hour >= 0 AND price_gpu_hour >= 0 AND price_ram_gb_hour >= 0 END,
           node_id, if(table_name = 'nodes', node_code, NULL), if(table_name = 'nodes', 'users', 'nodes'),
           if(table_name = 'nodes', provider_user_id, node_id), NULL
    FROM import_node_rows r WHERE table_name IN ('nodes', 'node_specs', 'node_pricing')
    UNION ALL
    SELECT table_name, task_id, r::varchar,
           CASE table_name
               WHEN 'tasks' THEN task_ref || user_id || created_at IS NOT NULL AND total_cost >= 0
                   AND status_code IN ('created', 'running', 'completed', 'failed')
               ELSE solver_type || docker_image IS NOT NULL AND estimated_cost >= 0 AND (${is_strict_json}) END,
           task_id, if(table_name = 'tasks', task_ref, NULL), if(table_name = 'tasks', 'users', 'tasks'),
           if(table_name = 'tasks', user_id, task_id), NULL
    FROM (SELECT * RENAME (parameters_json AS doc) FROM import_task_rows) r WHERE table_name IN ('tasks', 'task_configs')
    UNION ALL
    SELECT table_name, job_id, r::varchar,
           CASE table_name
               WHEN 'jobs' THEN job_ref || task_id || created_at IS NOT NULL AND retry_count >= 0
                   AND status_code IN ('queued', 'running', 'failed', 'completed') AND (finished_at < started_at) IS NOT TRUE
               WHEN 'job_results' THEN output_path || checksum || created_at IS NOT NULL
               WHEN 'validations' THEN status_code IN ('valid', 'invalid') AND created_at IS NOT NULL
               WHEN 'job_costs' THEN cpu_cost >= 0 AND gpu_cost >= 0 AND total_cost >= 0
               WHEN 'job_metrics' THEN metric_timestamp IS NOT NULL AND cpu_usage >= 0 AND gpu_usage >= 0 AND memory_usage >= 0
               ELSE log_sequence > 0 AND log_text || created_at IS NOT NULL END,
           concat(job_id, ' ', if(table_name = 'job_metrics', metric_timestamp, NULL), if(table_name = 'job_logs', log_sequence, NULL)),
           if(table_name = 'jobs', job_ref, NULL), if(table_name = 'jobs', 'tasks', 'jobs'),
           if(table_name = 'jobs', task_id, job_id), if(table_name = 'jobs', node_id, NULL)
    FROM import_job_rows r WHERE table_name IN ('jobs', 'job_results', 'validations', 'job_costs', 'job_metrics', 'job_logs')
), screened AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY content) > 1 THEN 'copy' WHEN valid IS NOT TRUE THEN 'invalid' END AS fate
    FROM imported
), judged AS MATERIALIZED (
    SELECT * REPLACE (coalesce(fate, CASE
        WHEN count(*) OVER (PARTITION BY table_name, fate, first_key) > 1
          OR count(second_key) OVER (PARTITION BY table_name, fate, second_key) > 1 THEN 'conflict' END) AS fate)
    FROM screened
), users AS (
    SELECT table_name AS parent, id AS parent_id FROM judged WHERE fate IS NULL AND table_name = 'users'
), owned AS (
    SELECT table_name AS parent, id AS parent_id FROM judged SEMI JOIN users USING (parent, parent_id) WHERE fate IS NULL
), published AS (
    FROM users UNION FROM owned UNION SELECT table_name, id FROM judged SEMI JOIN owned USING (parent, parent_id) WHERE fate IS NULL
)
SELECT table_name,
       CASE WHEN j.fate IS NOT NULL THEN j.fate WHEN j.parent IS NOT NULL AND p.parent IS NULL THEN 'orphan'
            WHEN node IS NOT NULL AND n.parent IS NULL THEN 'unlinked' ELSE 'kept' END AS fate,
       count(*) AS row_count, min(id) AS first_id
FROM judged j
LEFT JOIN published p ON p.parent = j.parent AND p.parent_id = j.parent_id
LEFT JOIN published n ON n.parent = 'nodes' AND n.parent_id = node
GROUP BY ALL
