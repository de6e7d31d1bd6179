SELECT task_ref, email AS buyer_email, status_code, t.created_at, total_cost, solver_type, docker_image,
       parameters_json, estimated_cost, (SELECT count(*) FROM oltp_jobs WHERE task_id = t.task_id) AS job_count
FROM oltp_tasks t JOIN oltp_users USING (user_id)
