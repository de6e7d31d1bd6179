SELECT workload_nk, outcome_label, solver_type, sum(jobs_count)::bigint AS jobs_count,
       sum(total_job_cost) AS total_job_cost,
       sum(jobs_count) / sum(sum(jobs_count)) OVER (PARTITION BY workload_nk) AS outcome_share,
       sum(total_runtime_minutes) / sum(jobs_count) AS avg_runtime_minutes,
       sum(avg_cpu_usage * jobs_count) / sum(jobs_count) AS avg_cpu_usage,
       sum(avg_gpu_usage * jobs_count) / sum(jobs_count) AS avg_gpu_usage,
       sum(avg_memory_usage * jobs_count) / sum(jobs_count) AS avg_memory_usage
FROM (${fact_job_execution_daily}) JOIN (${workload_solvers}) USING (workload_nk)
GROUP BY workload_nk, outcome_label, solver_type
