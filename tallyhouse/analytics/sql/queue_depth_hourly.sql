WITH jobs AS (
    SELECT solver_type, date_trunc('hour', j.created_at) AS created, date_trunc('hour', started_at) AS started,
           date_trunc('hour', finished_at) AS finished
    FROM oltp_jobs j JOIN oltp_tasks USING (task_id)
)
SELECT solver_type, hour_start,
       count(*) FILTER (created <= hour_start AND (least(started, finished) <= hour_start) IS NOT TRUE) AS waiting_jobs,
       count(*) FILTER (started <= hour_start AND (finished <= hour_start) IS NOT TRUE) AS running_jobs
FROM (SELECT DISTINCT solver_type, unnest([created, started, finished]) AS hour_start FROM jobs)
JOIN jobs USING (solver_type)
WHERE hour_start IS NOT NULL
GROUP BY ALL
