WITH moments AS (
    SELECT table_name, row_count,
           CASE WHEN table_name = 'dim_user_account' THEN (SELECT count(*) FROM user_history)
                WHEN table_name = 'dim_organization' THEN (SELECT count(DISTINCT organization_name) FROM user_history)
                WHEN table_name IN ('dim_task_status', 'dim_job_outcome', 'dim_finance_event') THEN row_count
                ELSE 0 END AS rows_before
    FROM (${build_warehouse})
)
SELECT table_name, rows_before, rows_before AS rows_while_stopped, row_count AS rows_after FROM moments
