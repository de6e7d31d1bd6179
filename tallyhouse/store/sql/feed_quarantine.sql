WITH ${judged_lines}
FROM (
    SELECT 'feed_users' AS feed, line_id, batch_ts, reason FROM user_lines
    UNION ALL SELECT 'feed_nodes', line_id, batch_ts, reason FROM node_lines
    UNION ALL SELECT 'feed_tasks', line_id, batch_ts, reason FROM task_lines
    UNION ALL SELECT 'feed_jobs', line_id, batch_ts, reason FROM job_lines
    UNION ALL SELECT 'feed_operations', line_id, batch_ts, reason FROM event_lines
)
WHERE reason IS NOT NULL
