WITH ${merge_pairs}, accounts AS (
    WITH batch AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00'), ${loaded_records} FROM (${merged_accounts})
), view_rows AS (
    WITH user_history AS (FROM accounts), ${loaded_records}
    SELECT 'view_task_summary' AS view_name, full_date, tasks_created_count AS items, total_actual_cost AS amount,
           organization_name
    FROM (${view_task_summary})
    UNION ALL SELECT 'view_job_execution', full_date, jobs_count, total_job_cost, buyer_organization
    FROM (${view_job_execution})
    UNION ALL SELECT 'view_finance', full_date, event_count, total_amount, organization_name FROM (${view_finance})
)
SELECT view_name, date_trunc('month', full_date)::date AS month, count(*) AS row_count, sum(items)::bigint AS item_count,
       sum(amount) AS total_amount, count(DISTINCT organization_name) AS organization_count
FROM view_rows
GROUP BY ALL
