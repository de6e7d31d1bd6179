WITH means AS (
    SELECT job_id, measure,
           (sign(sum(usage)) * (((200 * abs(sum(usage)))::hugeint + count(*)) // (2 * count(*))) * 0.01)::decimal(14, 4) AS mean
    FROM (UNPIVOT oltp_metrics ON cpu_usage, gpu_usage, memory_usage INTO NAME measure VALUE usage)
    GROUP BY ALL
), centred AS (
    SELECT *, count(*) OVER peers AS peer_count, median(mean) OVER peers AS peer_median
    FROM means JOIN oltp_jobs USING (job_id) JOIN oltp_tasks USING (task_id)
    WINDOW peers AS (PARTITION BY solver_type, docker_image, parameters_json, measure)
)
SELECT job_ref, measure, mean::decimal(10, 2) AS job_mean, peer_count, peer_median,
       median(abs(mean - peer_median)) OVER (PARTITION BY solver_type, docker_image, parameters_json, measure) AS peer_spread
FROM centred
QUALIFY peer_count >= 10 AND peer_spread > 0 AND abs(mean - peer_median) > 5 * peer_spread
