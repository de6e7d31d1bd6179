WITH sources AS (
    SELECT 'fact_task_daily' AS fact_name, total_cost AS amount, email IS NULL AS orphan,
           (SELECT count(*) FROM user_history
            WHERE user_nk = email AND effective_from <= t.created_at AND t.created_at < effective_to) AS bookings,
           status_code IN ('created', 'running', 'completed', 'failed') AS known, false AS unassigned
    FROM oltp_tasks t LEFT JOIN oltp_users USING (user_id)
    UNION ALL
    SELECT 'fact_finance_daily', amount, email IS NULL,
           (SELECT count(*) FROM user_history
            WHERE user_nk = email AND effective_from <= l.created_at AND l.created_at < effective_to),
           record_type = 'payout' OR (record_type = 'transaction' AND event_code IN ('debit', 'credit')), false
    FROM oltp_ledger l LEFT JOIN oltp_users USING (user_id)
    UNION ALL
    SELECT 'fact_job_execution_daily', total_cost, job_ref NOT IN (SELECT job_ref FROM (${extract_jobs})),
           coalesce(bookings, 0), known, unassigned
    FROM oltp_jobs LEFT JOIN (
        SELECT job_ref, count(*) AS bookings, count(outcome_label) > 0 AS known,
               bool_or(provider_email = '__UNASSIGNED_PROVIDER__' OR node_code = '__UNASSIGNED_NODE__') AS unassigned
        FROM (${booked_jobs}) GROUP BY job_ref
    ) USING (job_ref)
)
SELECT fact_name,
       CASE WHEN orphan THEN 'missing_parent' WHEN bookings = 0 THEN 'no_user_version' WHEN NOT known THEN 'unknown_code'
            WHEN bookings > 1 THEN 'counted_repeatedly' WHEN unassigned THEN 'unassigned' ELSE 'counted' END AS fate,
       count(*) AS source_rows, sum(coalesce(amount, 0)) AS source_amount,
       sum(if(known, bookings, 0))::bigint AS times_counted
FROM sources
GROUP BY ALL
