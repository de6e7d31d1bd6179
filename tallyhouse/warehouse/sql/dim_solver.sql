SELECT DISTINCT solver_type, if(solver_family_name = 'CFD Solvers', 'cfd', 'other') AS solver_family_code,
       solver_family_name
FROM (${keyed_tasks})
