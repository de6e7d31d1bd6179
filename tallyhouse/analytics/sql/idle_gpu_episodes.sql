WITH samples AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY metric_timestamp)
              - row_number() OVER (PARTITION BY job_id, gpu_usage < 5 ORDER BY metric_timestamp) AS island
    FROM oltp_metrics
)
SELECT job_ref, min(metric_timestamp) AS idle_from, max(metric_timestamp) AS idle_to, node_code,
       count(*) AS sample_count, avg(cpu_usage) AS avg_cpu_usage,
       (epoch_us(idle_to) - epoch_us(idle_from)) / 3.6e9 * price_gpu_hour AS idle_cost
FROM samples JOIN oltp_jobs USING (job_id) JOIN oltp_nodes USING (node_id)
WHERE gpu_usage < 5 AND gpu_model <> ''
GROUP BY job_ref, node_code, price_gpu_hour, island
HAVING sample_count >= 3
