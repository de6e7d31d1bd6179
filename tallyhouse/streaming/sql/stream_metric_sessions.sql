WITH times AS (
    SELECT DISTINCT trim(job_ref, ' ') AS job_ref, event_timestamp AS ts
    FROM feed_operations WHERE record_type = 'job_metric' AND job_ref IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_ref ORDER BY ts) AS session_number
    FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY job_ref ORDER BY ts) + INTERVAL 30 MINUTE AS opens FROM times)
)
SELECT job_ref, min(ts) AS session_start, max(ts) AS session_end, count(*) AS sample_count
FROM numbered
GROUP BY job_ref, session_number
