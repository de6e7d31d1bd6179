WITH verdicts AS (
    SELECT 'feed_users' AS feed, line_id, MAP {'balance': balance >= 0} AS rules
    FROM (FROM feed_users UNION ALL BY NAME SELECT NULL AS line_id)
    UNION ALL
    SELECT 'feed_nodes', line_id, MAP {
        'cpu_cores': cpu_cores > 0, 'ram_gb': ram_gb > 0, 'disk_gb': disk_gb > 0, 'price_cpu_hour': price_cpu_hour >= 0,
        'price_gpu_hour': price_gpu_hour >= 0, 'price_ram_gb_hour': price_ram_gb_hour >= 0}
    FROM (FROM feed_nodes UNION ALL BY NAME SELECT NULL AS line_id)
    UNION ALL
    SELECT 'feed_tasks', line_id, MAP {'total_cost': total_cost >= 0, 'estimated_cost': estimated_cost >= 0}
    FROM (FROM feed_tasks UNION ALL BY NAME SELECT NULL AS line_id)
    UNION ALL
    SELECT 'feed_jobs', line_id, MAP {
        'retry_count': retry_count >= 0, 'cpu_cost': cpu_cost >= 0, 'gpu_cost': gpu_cost >= 0,
        'total_cost': total_cost >= 0, 'finished_at': finished_at >= started_at}
    FROM (FROM feed_jobs UNION ALL BY NAME SELECT NULL AS line_id)
    UNION ALL
    SELECT 'feed_operations', line_id, MAP {
        'cpu_usage': if(record_type = 'job_metric', cpu_usage >= 0 AND cpu_usage < 10000, NULL),
        'gpu_usage': if(record_type = 'job_metric', gpu_usage >= 0 AND gpu_usage < 10000, NULL),
        'memory_usage': if(record_type = 'job_metric', memory_usage >= 0, NULL),
        'amount': if(record_type IN ('transaction', 'payout'), amount > 0, NULL)}
    FROM (FROM feed_operations UNION ALL BY NAME SELECT NULL AS line_id)
)
SELECT feed, key AS column_name, count(DISTINCT line_id) FILTER (value IS NOT NULL) AS checked,
       count(DISTINCT line_id) FILTER (NOT value) AS violations, min(line_id) FILTER (NOT value) AS first_line_id
FROM (SELECT feed, line_id, unnest(map_entries(rules), recursive := true) FROM verdicts)
GROUP BY ALL
