SELECT workload_nk, arg_min(solver_type, task_id) AS solver_type,
       arg_min(solver_family_name, task_id) AS solver_family_name
FROM (${keyed_tasks})
GROUP BY workload_nk
