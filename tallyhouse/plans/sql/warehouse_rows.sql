-- Every row that a load makes of the records and the merged user_history: its table, identity and
-- content as text, and for a fact its count and amount. Each table also has one row without identity.
WITH solvers AS (${dim_solver}), nodes AS (${dim_node})
SELECT 'dim_user_account' AS table_name, user_sk AS identity, h::varchar AS content, NULL AS items, NULL AS amount
FROM user_history h
UNION ALL SELECT DISTINCT 'dim_organization', organization_name, '', NULL, NULL
FROM (SELECT organization_name FROM user_history UNION SELECT organization_name FROM (${extract_users}))
UNION ALL SELECT 'dim_date', date_key::varchar, '', NULL, NULL FROM (${dim_date})
UNION ALL SELECT 'dim_solver', solver_type, solver_family_code, NULL, NULL FROM solvers
UNION ALL SELECT DISTINCT 'dim_solver_family', solver_family_code, '', NULL, NULL FROM solvers
UNION ALL SELECT 'dim_node', node_nk, nodes::varchar, NULL, NULL FROM nodes
UNION ALL SELECT DISTINCT 'dim_gpu_family', gpu_family_name, '', NULL, NULL FROM nodes
UNION ALL SELECT 'dim_workload_profile', workload_nk, w::varchar, NULL, NULL FROM (${dim_workload_profile}) w
UNION ALL SELECT 'dim_parameter_tag', t::varchar, '', NULL, NULL FROM (${dim_parameter_tag}) t
UNION ALL SELECT 'bridge_workload_tag', b::varchar, '', NULL, NULL FROM (${bridge_workload_tag}) b
UNION ALL SELECT 'dim_task_status', range::varchar, '', NULL, NULL FROM range(4)
UNION ALL SELECT 'dim_job_outcome', range::varchar, '', NULL, NULL FROM range(6)
UNION ALL SELECT 'dim_finance_event', range::varchar, '', NULL, NULL FROM range(4)
UNION ALL SELECT 'fact_task_daily', (date_key, user_sk, workload_nk, status_code)::varchar,
       (tasks_created_count, jobs_requested_count, total_estimated_cost, total_actual_cost)::varchar,
       tasks_created_count, total_actual_cost
FROM (${fact_task_daily}) JOIN user_history ON user_nk = buyer_email AND effective_from = buyer_from
UNION ALL SELECT 'fact_job_execution_daily',
       (date_key, b.user_sk, p.user_sk, node_code, workload_nk, outcome_label)::varchar,
       (jobs_count, total_runtime_minutes, total_cpu_cost, total_gpu_cost, total_job_cost,
        avg_cpu_usage, avg_gpu_usage, avg_memory_usage)::varchar,
       jobs_count, total_job_cost
FROM (${fact_job_execution_daily})
JOIN user_history b ON b.user_nk = buyer_email AND b.effective_from = buyer_from
JOIN user_history p ON p.user_nk = provider_email AND p.effective_from = provider_from
UNION ALL SELECT 'fact_finance_daily', (date_key, user_sk, event_code)::varchar, (event_count, total_amount)::varchar,
       event_count, total_amount
FROM (${fact_finance_daily}) JOIN user_history ON user_nk = user_email AND effective_from = user_from
UNION ALL SELECT unnest(['dim_organization', 'dim_date', 'dim_solver', 'dim_solver_family', 'dim_workload_profile',
                         'dim_parameter_tag', 'bridge_workload_tag']), NULL, NULL, NULL, NULL
UNION ALL SELECT unnest(['fact_task_daily', 'fact_job_execution_daily', 'fact_finance_daily']), NULL, NULL, 0, 0
