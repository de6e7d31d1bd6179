-- The tasks with their workload key and solver family.
SELECT *, md5(concat_ws('|', solver_type, docker_image, parameters_json)) AS workload_nk,
       if(solver_type IN ('OpenFOAM', 'SU2'), 'CFD Solvers', 'Other Solvers') AS solver_family_name
FROM oltp_tasks
