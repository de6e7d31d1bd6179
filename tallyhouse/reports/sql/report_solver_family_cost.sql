WITH totals AS (
    SELECT grain, date_trunc(grain, strptime(date_key::varchar, '%Y%m%d'))::date AS period_start, solver_family_name,
           sum(tasks_created_count)::bigint AS task_count, sum(jobs_requested_count)::bigint AS job_count,
           sum(if(status_code = 'created', tasks_created_count, 0))::bigint AS open_tasks,
           sum(if(status_code = 'running', tasks_created_count, 0))::bigint AS in_progress_tasks,
           sum(completed_tasks_count + failed_tasks_count)::bigint AS closed_tasks,
           sum(total_estimated_cost) AS estimated_cost, sum(total_actual_cost) AS actual_cost
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM (${fact_task_daily}))
    JOIN (${workload_solvers}) USING (workload_nk)
    GROUP BY ALL
)
SELECT *, actual_cost / nullif(sum(actual_cost) OVER families, 0) AS cost_share,
       rank() OVER (families ORDER BY actual_cost DESC)::int AS cost_rank
FROM totals
WINDOW families AS (PARTITION BY grain, period_start)
