WITH fact AS (${fact_job_execution_daily})
SELECT tag_key, tag_value, count(DISTINCT workload_nk) AS workload_count, sum(jobs_count)::bigint AS jobs_count,
       sum(total_job_cost) AS total_job_cost, sum(total_runtime_minutes) AS total_runtime_minutes,
       sum(total_job_cost) / sum(jobs_count) AS cost_per_job, sum(total_runtime_minutes) / sum(jobs_count) AS minutes_per_job,
       cost_per_job / (SELECT nullif(sum(total_job_cost), 0) / sum(jobs_count) FROM fact) AS cost_lift,
       minutes_per_job / (SELECT nullif(sum(total_runtime_minutes), 0) / sum(jobs_count) FROM fact) AS runtime_lift
FROM fact JOIN (${bridge_workload_tag}) USING (workload_nk)
GROUP BY tag_key, tag_value
