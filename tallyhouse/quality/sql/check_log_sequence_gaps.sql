WITH numbers AS (
    SELECT DISTINCT trim(job_ref, ' ') AS job_ref, try_cast(regexp_extract(event_ref, '^ *\+?([0-9]+) *$', 1) AS int) AS n
    FROM feed_operations WHERE record_type = 'job_log' AND job_ref IS NOT NULL AND n > 0
)
SELECT job_ref, lag(n, 1, 0) OVER (PARTITION BY job_ref ORDER BY n) + 1 AS missing_from, n - 1 AS missing_to,
       n - missing_from AS missing_count
FROM numbers
QUALIFY missing_count > 0
