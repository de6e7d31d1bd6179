WITH lines AS (
    SELECT DISTINCT * REPLACE (trim(job_ref, ' ') AS job_ref)
    FROM feed_operations WHERE job_ref IS NOT NULL AND event_timestamp IS NOT NULL
), samples AS (
    FROM lines WHERE record_type = 'job_metric' AND cpu_usage + gpu_usage + memory_usage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_ref, event_timestamp ORDER BY batch_ts DESC, line_id DESC) = 1
)
SELECT l.line_id, l.job_ref, l.event_timestamp AS logged_at, s.event_timestamp AS sampled_at,
       s.cpu_usage, s.gpu_usage, s.memory_usage
FROM (FROM lines WHERE record_type = 'job_log') l
ASOF LEFT JOIN samples s ON l.job_ref = s.job_ref AND l.event_timestamp >= s.event_timestamp
