WITH placements AS (
    SELECT job_ref, coalesce(reported, node_code) AS node_code
    FROM oltp_jobs JOIN oltp_nodes USING (node_id)
    FULL JOIN (
        SELECT trim(job_ref, ' ') AS job_ref, last(trim(node_code, ' ') ORDER BY batch_ts, line_id) AS reported
        FROM feed_jobs WHERE trim(node_code, ' ') <> '' GROUP BY 1
    ) USING (job_ref)
), samples AS (
    SELECT DISTINCT line_id, trim(job_ref, ' ') AS job_ref, cpu_usage, gpu_usage, memory_usage,
           time_bucket(INTERVAL 30 MINUTE, event_timestamp) - to_minutes(unnest([0, 30])) AS window_start
    FROM feed_operations
    WHERE record_type = 'job_metric' AND job_ref IS NOT NULL AND event_timestamp IS NOT NULL
      AND cpu_usage BETWEEN 0 AND 9999.99 AND gpu_usage BETWEEN 0 AND 9999.99 AND memory_usage >= 0
)
SELECT ifnull(node_code, '__UNASSIGNED_NODE__') AS node_code, window_start, count(*) AS sample_count,
       avg(cpu_usage) AS avg_cpu_usage, avg(gpu_usage) AS avg_gpu_usage, max(memory_usage) AS max_memory_usage
FROM samples LEFT JOIN placements USING (job_ref)
GROUP BY ALL
