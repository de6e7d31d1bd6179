WITH observations AS (
    SELECT solver_type, tag_key, try_cast(tag_value AS double) AS setting, j.total_cost::double AS cost,
           (epoch_us(finished_at) - epoch_us(started_at)) / 6e7 AS minutes
    FROM oltp_jobs j JOIN oltp_tasks USING (task_id) JOIN (${parameter_members}) USING (parameters_json)
    WHERE j.status_code = 'completed' AND minutes > 0 AND cost > 0 AND is_number AND setting > 0
)
SELECT solver_type, tag_key, count(*) AS job_count, regr_slope(ln(minutes), ln(setting)) AS runtime_slope,
       regr_slope(ln(cost), ln(setting)) AS cost_slope,
       if(count(DISTINCT minutes) > 1, corr(ln(minutes), ln(setting)), NULL) AS runtime_correlation
FROM observations
GROUP BY solver_type, tag_key
HAVING job_count >= 30 AND count(DISTINCT setting) > 1
