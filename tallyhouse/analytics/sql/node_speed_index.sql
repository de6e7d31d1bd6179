WITH RECURSIVE fit AS (
    SELECT 0 AS step, node_code, [solver_type, docker_image, parameters_json] AS workload,
           ln((epoch_us(finished_at) - epoch_us(started_at)) / 6e7) AS y, 0::double AS node_effect
    FROM oltp_jobs j JOIN oltp_tasks USING (task_id) JOIN oltp_nodes USING (node_id)
    WHERE j.status_code = 'completed' AND finished_at > started_at
    UNION ALL
    SELECT step + 1, node_code, workload, y, sum(y - workload_effect) OVER own / (count(*) OVER own + 1)
    FROM (SELECT *, avg(y - node_effect) OVER (PARTITION BY workload) AS workload_effect FROM fit WHERE step < 10)
    WINDOW own AS (PARTITION BY node_code)
)
SELECT node_code, count(*) AS job_count, exp(-any_value(node_effect)) AS speed_index
FROM fit
WHERE step = 10
GROUP BY node_code
