SELECT strptime(date_key::varchar, '%Y%m%d')::date AS full_date, b.user_name AS buyer_name,
       ifnull(p.user_name, 'Unassigned Provider') AS provider_name, b.organization_name AS buyer_organization,
       p.organization_name AS provider_organization, node_code, solver_type, solver_family_name,
       f.* EXCLUDE (date_key, buyer_email, buyer_from, provider_email, provider_from, node_code, workload_nk)
FROM (${fact_job_execution_daily}) f
JOIN (${workload_solvers}) USING (workload_nk)
JOIN user_history b ON b.user_nk = buyer_email AND b.effective_from = buyer_from
LEFT JOIN user_history p ON p.user_nk = provider_email AND p.effective_from = provider_from
