SELECT task_ref, t.status_code, t.total_cost, count(job_id) AS job_count, coalesce(sum(j.total_cost), 0) AS jobs_cost,
       CASE WHEN t.status_code = 'created' THEN count(*) FILTER (j.status_code <> 'queued') = 0
            WHEN t.status_code = 'completed' THEN coalesce(bool_and(j.status_code = 'completed'), false)
            WHEN t.status_code IN ('running', 'failed') THEN count(*) FILTER (j.status_code = t.status_code) > 0
            ELSE false END AS status_ok,
       NOT (t.status_code IN ('completed', 'failed') AND t.total_cost <> jobs_cost) AS cost_ok
FROM oltp_tasks t LEFT JOIN oltp_jobs j USING (task_id)
GROUP BY task_ref, t.status_code, t.total_cost
HAVING NOT status_ok OR NOT cost_ok
