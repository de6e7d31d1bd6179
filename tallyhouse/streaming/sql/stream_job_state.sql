SELECT trim(job_ref, ' ') AS job_ref, status_code, nullif(trim(node_code, ' '), '') AS node_code, retry_count, started_at,
       finished_at, last_value(if(cpu_cost + gpu_cost IS NULL, NULL, total_cost) IGNORE NULLS) OVER arrival AS total_cost,
       batch_ts, line_id
FROM feed_jobs
WHERE job_ref IS NOT NULL AND status_code IN ('queued', 'running', 'failed', 'completed')
WINDOW arrival AS (PARTITION BY trim(job_ref, ' ') ORDER BY batch_ts, line_id)
QUALIFY lead(line_id) OVER arrival IS NULL
