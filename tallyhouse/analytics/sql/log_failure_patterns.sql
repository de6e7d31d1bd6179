WITH statuses AS (
    SELECT job_ref, coalesce(reported, status_code) AS status
    FROM oltp_jobs FULL JOIN (
        SELECT trim(job_ref, ' ') AS job_ref, last(status_code ORDER BY batch_ts, line_id) AS reported
        FROM feed_jobs WHERE status_code IS NOT NULL GROUP BY 1
    ) USING (job_ref)
)
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS log_pattern,
       count(DISTINCT line_id) AS line_count, count(DISTINCT job_ref) AS job_count,
       count(DISTINCT job_ref) FILTER (status = 'failed') AS failed_jobs, failed_jobs / job_count AS failed_share
FROM (SELECT line_id, trim(job_ref, ' ') AS job_ref, message FROM feed_operations WHERE record_type = 'job_log')
LEFT JOIN statuses USING (job_ref)
WHERE job_ref IS NOT NULL AND message IS NOT NULL
GROUP BY log_pattern
