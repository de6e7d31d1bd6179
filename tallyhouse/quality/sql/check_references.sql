WITH links(entity, rule_name, field, parent) AS (VALUES
    ('nodes', 'node_provider', 'provider_email', 'users'), ('tasks', 'task_buyer', 'buyer_email', 'users'),
    ('jobs', 'job_task', 'task_ref', 'tasks'), ('jobs', 'job_node', 'node_code', 'nodes'),
    ('job_metric', 'metric_job', 'job_ref', 'jobs'), ('job_log', 'log_job', 'job_ref', 'jobs'),
    ('transaction', 'transaction_user', 'user_email', 'users'), ('payout', 'payout_provider', 'provider_email', 'users')
), stored AS (
    SELECT 'users' AS parent, email AS key, true AS is_stored FROM oltp_users
    UNION SELECT 'nodes', node_code, true FROM oltp_nodes
    UNION SELECT 'tasks', task_ref, true FROM oltp_tasks
    UNION SELECT 'jobs', job_ref, true FROM oltp_jobs
), delivered AS (
    SELECT 'users' AS parent, trim(email, ' ') AS key, min(batch_ts) AS first_ts FROM feed_users GROUP BY ALL
    UNION ALL SELECT 'nodes', trim(node_code, ' '), min(batch_ts) FROM feed_nodes GROUP BY ALL
    UNION ALL SELECT 'tasks', trim(task_ref, ' '), min(batch_ts) FROM feed_tasks GROUP BY ALL
    UNION ALL SELECT 'jobs', trim(job_ref, ' '), min(batch_ts) FROM feed_jobs GROUP BY ALL
)
SELECT rule_name,
       CASE WHEN key IS NULL THEN 'blank' WHEN is_stored THEN 'stored' WHEN first_ts <= batch_ts THEN 'delivered'
            WHEN first_ts IS NOT NULL THEN 'delivered_later' ELSE 'unknown' END AS resolution,
       count(DISTINCT line_id) AS line_count, count(DISTINCT key) AS key_count
FROM (
    SELECT *, nullif(trim(json_extract_string(line, field), ' '), '') AS key
    FROM (${entity_lines}) JOIN links USING (entity)
)
LEFT JOIN stored USING (parent, key)
LEFT JOIN delivered USING (parent, key)
GROUP BY ALL
