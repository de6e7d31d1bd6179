-- Named subqueries, to follow a WITH below merge_pairs: the records after the load, with natural keys as ids.
oltp_users AS (
    SELECT email AS user_id, email, unnest(coalesce(new, old)) FROM user_pairs
), oltp_nodes AS (
    SELECT node_code AS node_id, provider_email AS provider_user_id, * EXCLUDE (provider_email)
    FROM (SELECT node_code, unnest(coalesce(new, old)) FROM node_pairs)
), oltp_tasks AS (
    SELECT task_ref AS task_id, buyer_email AS user_id, * EXCLUDE (buyer_email)
    FROM (SELECT task_ref, unnest(coalesce(new, old)) FROM task_pairs)
), oltp_jobs AS (
    SELECT job_ref AS job_id, task_ref AS task_id, node_code AS node_id, * EXCLUDE (task_ref, node_code)
    FROM (SELECT job_ref, unnest(coalesce(new, old)) FROM job_pairs)
    LEFT JOIN (SELECT job_ref, unnest(coalesce(new, old)) FROM validation_pairs) USING (job_ref)
    LEFT JOIN (SELECT job_ref, unnest(coalesce(new, old)) FROM cost_pairs) USING (job_ref)
), oltp_metrics AS (
    SELECT job_ref AS job_id, metric_timestamp, unnest(coalesce(new, old)) FROM metric_pairs
), oltp_ledger AS (
    SELECT email AS user_id, * EXCLUDE (email)
    FROM (SELECT record_type, event_ref, unnest(coalesce(new, old)) FROM ledger_pairs)
)
