SELECT grouping(month, solver_family_name, gpu_family_name, price_band)::int AS level_mask,
       month, solver_family_name, gpu_family_name, price_band, sum(jobs_count)::bigint AS jobs_count,
       sum(total_runtime_minutes) AS total_runtime_minutes, sum(total_job_cost) AS total_job_cost,
       count(DISTINCT buyer_email) AS buyer_count
FROM (SELECT *, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month FROM (${fact_job_execution_daily}))
JOIN (${workload_solvers}) USING (workload_nk)
JOIN (${dim_node}) ON node_nk = node_code
GROUP BY CUBE (month, solver_family_name, gpu_family_name, price_band)
HAVING count(*) > 0
