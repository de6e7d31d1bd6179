SELECT strftime(d, '%Y%m%d')::int AS date_key, d AS full_date, isodow(d)::int AS day_of_week, dayname(d) AS day_name,
       day(d)::int AS day_of_month, month(d)::int AS month_number, monthname(d) AS month_name,
       quarter(d)::int AS quarter_number, year(d)::int AS year_number, weekofyear(d)::int AS week_of_year,
       isodow(d) > 5 AS is_weekend
FROM (
    SELECT created_at::date AS d FROM oltp_tasks
    UNION SELECT created_at::date FROM oltp_ledger
    UNION SELECT coalesce(finished_at, started_at, created_at)::date FROM oltp_jobs
)
