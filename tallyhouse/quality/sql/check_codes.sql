SELECT lookup_name, code, count(DISTINCT line_id) AS line_count, min(batch_ts) AS first_batch, max(batch_ts) AS last_batch
FROM (
    SELECT line_id, batch_ts, 'role_types' AS lookup_name, role_code AS code, ['buyer', 'provider', 'admin'] AS known
    FROM feed_users
    UNION ALL SELECT line_id, batch_ts, 'node_statuses', status_code, ['online', 'offline', 'busy'] FROM feed_nodes
    UNION ALL SELECT line_id, batch_ts, 'task_statuses', status_code, ['created', 'running', 'completed', 'failed']
    FROM feed_tasks
    UNION ALL SELECT line_id, batch_ts, 'job_statuses', status_code, ['queued', 'running', 'failed', 'completed']
    FROM feed_jobs
    UNION ALL SELECT line_id, batch_ts, 'validation_statuses', validation_status_code, ['valid', 'invalid', '']
    FROM feed_jobs
    UNION ALL SELECT line_id, batch_ts, 'transaction_types', event_code, ['debit', 'credit']
    FROM feed_operations WHERE record_type = 'transaction'
    UNION ALL SELECT line_id, batch_ts, 'payout_statuses', event_code, ['pending', 'paid']
    FROM feed_operations WHERE record_type = 'payout'
)
WHERE NOT list_contains(known, code)
GROUP BY ALL
