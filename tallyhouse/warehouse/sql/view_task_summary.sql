SELECT strptime(date_key::varchar, '%Y%m%d')::date AS full_date, user_name AS buyer_name, organization_name,
       solver_family_name, solver_type, status_code AS task_status,
       f.* EXCLUDE (date_key, buyer_email, buyer_from, workload_nk, status_code)
FROM (${fact_task_daily}) f
JOIN (${workload_solvers}) USING (workload_nk)
JOIN user_history ON user_nk = buyer_email AND effective_from = buyer_from
