WITH monthly AS (
    SELECT provider_email, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month,
           sum(jobs_count)::bigint AS jobs_count, sum(total_job_cost) AS job_value, sum(paid) AS paid_amount,
           sum(pending) AS pending_amount
    FROM (
        SELECT provider_email, date_key, jobs_count, total_job_cost, 0 AS paid, 0 AS pending
        FROM (${fact_job_execution_daily}) WHERE provider_email <> '__UNASSIGNED_PROVIDER__'
        UNION ALL
        SELECT user_email, date_key, 0, 0, if(event_code = 'payout_paid', total_amount, 0),
               if(event_code = 'payout_pending', total_amount, 0)
        FROM (${fact_finance_daily}) WHERE event_code LIKE 'payout%'
    )
    GROUP BY ALL
)
SELECT *, sum(job_value - paid_amount - pending_amount) OVER (PARTITION BY provider_email ORDER BY month) AS unsettled
FROM monthly
