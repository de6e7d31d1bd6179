-- Every feed row with its entity and its values as JSON.
SELECT 'feed_users' AS feed, 'users' AS entity, line_id, batch_ts, to_json(f) AS line FROM feed_users f
UNION ALL SELECT 'feed_nodes', 'nodes', line_id, batch_ts, to_json(f) FROM feed_nodes f
UNION ALL SELECT 'feed_tasks', 'tasks', line_id, batch_ts, to_json(f) FROM feed_tasks f
UNION ALL SELECT 'feed_jobs', 'jobs', line_id, batch_ts, to_json(f) FROM feed_jobs f
UNION ALL SELECT 'feed_operations', record_type, line_id, batch_ts, to_json(f) FROM feed_operations f
WHERE record_type IN ('job_metric', 'job_log', 'transaction', 'payout')
