-- Means and runtimes are rounded in whole numbers: n / d is sign(n) * ((2|n| + d) // 2d).
WITH sampled AS (
    SELECT job_id,
           list_transform([sum(cpu_usage), sum(gpu_usage), sum(memory_usage)],
                          lambda s: sign(s) * (((200 * abs(s))::hugeint + count(*)) // (2 * count(*))) * 0.01) AS means
    FROM oltp_metrics GROUP BY job_id
), timed AS (
    SELECT *, coalesce(finished_at, started_at, created_at) AS event_ts,
           epoch_us(event_ts) - epoch_us(coalesce(started_at, created_at)) AS micros
    FROM oltp_jobs
)
SELECT job_ref, task_ref, b.email AS buyer_email, p.email AS provider_email, node_code, event_ts,
       j.status_code AS job_status_code, ifnull(validation_status_code, 'not_checked') AS validation_status_code,
       (sign(micros) * ((abs(micros) + 3000) // 6000) * 0.0001)::decimal(16, 4) AS runtime_minutes,
       ifnull(cpu_cost, 0) AS cpu_cost, ifnull(gpu_cost, 0) AS gpu_cost, ifnull(j.total_cost, 0) AS total_job_cost,
       ifnull(means[1], 0)::decimal(10, 2) AS avg_cpu_usage, ifnull(means[2], 0)::decimal(10, 2) AS avg_gpu_usage,
       ifnull(means[3], 0)::decimal(10, 2) AS avg_memory_usage, solver_type, workload_nk
FROM timed j
JOIN (${keyed_tasks}) USING (task_id)
JOIN oltp_users b USING (user_id)
LEFT JOIN sampled USING (job_id)
LEFT JOIN oltp_nodes USING (node_id)
LEFT JOIN oltp_users p ON p.user_id = provider_user_id
