SELECT solver_type, if(estimated_cost >= 150, 'high', if(estimated_cost >= 50, 'medium', 'low')) AS cost_band,
       count(*) AS task_count, sum(estimated_cost) AS estimated_total, sum(total_cost) AS actual_total,
       count(*) FILTER (total_cost > estimated_cost) AS overrun_count,
       quantile_cont(total_cost::double / estimated_cost, 0.5) AS median_ratio,
       quantile_cont(total_cost::double / estimated_cost, 0.9) AS p90_ratio
FROM oltp_tasks
WHERE status_code = 'completed' AND estimated_cost > 0
GROUP BY ALL
