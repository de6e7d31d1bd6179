SELECT t.task_ref, t.created_at, count(DISTINCT trim(job_ref, ' ')) AS jobs_started, min(started_at) AS first_started_at,
       (epoch_us(first_started_at) - epoch_us(t.created_at)) / 1e6 AS delay_seconds, jobs_started = 0 AS missed
FROM (
    SELECT DISTINCT trim(task_ref, ' ') AS task_ref, created_at
    FROM feed_tasks WHERE task_ref IS NOT NULL AND created_at IS NOT NULL
) t
LEFT JOIN feed_jobs j ON trim(j.task_ref, ' ') = t.task_ref AND job_ref IS NOT NULL
    AND started_at BETWEEN t.created_at AND t.created_at + INTERVAL 1 HOUR
GROUP BY t.task_ref, t.created_at
