WITH moves AS (
    SELECT batch_ts, job_ref, to_status,
           coalesce(lag(to_status) OVER (PARTITION BY job_ref ORDER BY batch_ts, line_id), status_code, 'new') AS from_status
    FROM (
        SELECT DISTINCT line_id, batch_ts, trim(job_ref, ' ') AS job_ref, status_code AS to_status
        FROM feed_jobs WHERE job_ref IS NOT NULL AND status_code IN ('queued', 'running', 'failed', 'completed')
    )
    LEFT JOIN oltp_jobs USING (job_ref)
)
SELECT batch_ts, from_status, to_status, count(*) AS line_count, count(DISTINCT job_ref) AS job_count,
       from_status || '>' || to_status
           IN ('completed>queued', 'completed>running', 'failed>queued', 'failed>running', 'running>queued') AS is_backward
FROM moves
GROUP BY ALL
