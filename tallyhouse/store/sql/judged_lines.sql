-- Named subqueries, to follow a WITH: the distinct lines of each feed with trimmed keys and the
-- reason for their rejection, and the keys that are stored or accepted.
user_lines AS (
    SELECT DISTINCT * REPLACE (trim(email, ' ') AS email),
           CASE WHEN list_count([email, password_hash, role_code, name, balance::varchar, created_at::varchar]) < 6
                    THEN 'missing_value'
                WHEN role_code NOT IN ('buyer', 'provider', 'admin') THEN 'unknown_code'
                WHEN balance < 0 THEN 'bad_value' END AS reason
    FROM feed_users
), known_users AS (
    SELECT email FROM oltp_users UNION SELECT email FROM user_lines WHERE reason IS NULL
), node_lines AS (
    SELECT DISTINCT * REPLACE (trim(node_code, ' ') AS node_code, trim(provider_email, ' ') AS provider_email,
                               nullif(gpu_model, '') AS gpu_model),
           CASE WHEN node_code || provider_email || status_code IS NULL OR created_at IS NULL
                  OR cpu_cores + ram_gb + disk_gb + price_cpu_hour + price_gpu_hour + price_ram_gb_hour IS NULL
                    THEN 'missing_value'
                WHEN status_code NOT IN ('online', 'offline', 'busy') THEN 'unknown_code'
                WHEN least(cpu_cores, ram_gb, disk_gb) <= 0
                  OR least(price_cpu_hour, price_gpu_hour, price_ram_gb_hour) < 0 THEN 'bad_value'
                WHEN trim(provider_email, ' ') NOT IN (FROM known_users) THEN 'unknown_parent' END AS reason
    FROM feed_nodes
), known_nodes AS (
    SELECT node_code FROM oltp_nodes UNION SELECT node_code FROM node_lines WHERE reason IS NULL
), task_lines AS (
    SELECT DISTINCT f.* REPLACE (trim(task_ref, ' ') AS task_ref, trim(buyer_email, ' ') AS buyer_email,
                                 canonical_json AS parameters_json),
           CASE WHEN task_ref || buyer_email || status_code || solver_type || parameters_json || docker_image IS NULL
                  OR created_at IS NULL OR total_cost + estimated_cost IS NULL THEN 'missing_value'
                WHEN status_code NOT IN ('created', 'running', 'completed', 'failed') THEN 'unknown_code'
                WHEN least(total_cost, estimated_cost) < 0 OR canonical_json IS NULL THEN 'bad_value'
                WHEN trim(buyer_email, ' ') NOT IN (FROM known_users) THEN 'unknown_parent' END AS reason
    FROM feed_tasks f LEFT JOIN (${json_normal_forms}) ON doc = parameters_json
), known_tasks AS (
    SELECT task_ref FROM oltp_tasks UNION SELECT task_ref FROM task_lines WHERE reason IS NULL
), job_lines AS (
    SELECT DISTINCT * REPLACE (
               trim(job_ref, ' ') AS job_ref, trim(task_ref, ' ') AS task_ref,
               CASE WHEN nullif(trim(node_code, ' '), '') IN (FROM known_nodes) THEN trim(node_code, ' ') END AS node_code
           ),
           CASE WHEN job_ref || task_ref || status_code IS NULL OR retry_count IS NULL OR created_at IS NULL
                    THEN 'missing_value'
                WHEN status_code NOT IN ('queued', 'running', 'failed', 'completed') THEN 'unknown_code'
                WHEN retry_count < 0 OR finished_at < started_at THEN 'bad_value'
                WHEN trim(task_ref, ' ') NOT IN (FROM known_tasks) THEN 'unknown_parent' END AS reason
    FROM feed_jobs
), known_jobs AS (
    SELECT job_ref FROM oltp_jobs UNION SELECT job_ref FROM job_lines WHERE reason IS NULL
), event_lines AS (
    SELECT *, CASE
        WHEN record_type = 'job_metric' THEN CASE
            WHEN job_ref IS NULL OR event_timestamp IS NULL OR cpu_usage + gpu_usage + memory_usage IS NULL
                THEN 'missing_value'
            WHEN least(cpu_usage, gpu_usage, memory_usage) < 0 OR greatest(cpu_usage, gpu_usage) >= 10000 THEN 'bad_value'
            WHEN job_ref NOT IN (FROM known_jobs) THEN 'unknown_parent' END
        WHEN record_type = 'job_log' THEN CASE
            WHEN job_ref || event_ref || message IS NULL OR event_timestamp IS NULL THEN 'missing_value'
            WHEN coalesce(log_sequence, 0) < 1 THEN 'bad_value'
            WHEN job_ref NOT IN (FROM known_jobs) THEN 'unknown_parent' END
        WHEN record_type IN ('transaction', 'payout') THEN CASE
            WHEN event_ref || email || event_code IS NULL OR amount IS NULL OR event_timestamp IS NULL THEN 'missing_value'
            WHEN record_type || ' ' || event_code
                NOT IN ('transaction debit', 'transaction credit', 'payout pending', 'payout paid') THEN 'unknown_code'
            WHEN amount <= 0 THEN 'bad_value'
            WHEN email NOT IN (FROM known_users) THEN 'unknown_parent' END
        ELSE 'unknown_record_type' END AS reason
    FROM (
        SELECT DISTINCT * REPLACE (trim(job_ref, ' ') AS job_ref),
               trim(if(record_type = 'payout', provider_email, user_email), ' ') AS email,
               try_cast(regexp_extract(event_ref, '^ *\+?([0-9]+) *$', 1) AS int) AS log_sequence
        FROM feed_operations
    )
)
