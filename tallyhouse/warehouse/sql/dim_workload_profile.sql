SELECT workload_nk, arg_min(solver_type, task_id) AS solver_type, arg_min(docker_image, task_id) AS docker_image,
       md5(arg_min(parameters_json, task_id))[:12] AS parameter_signature,
       if(max(estimated_cost) >= 150, 'high', if(max(estimated_cost) >= 50, 'medium', 'low')) AS estimated_cost_band
FROM (${keyed_tasks})
GROUP BY workload_nk
