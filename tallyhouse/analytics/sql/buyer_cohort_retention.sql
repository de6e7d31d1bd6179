WITH tasks AS (
    SELECT *, date_trunc('week', created_at)::date AS monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM oltp_tasks
)
SELECT cohort_week, ((monday - cohort_week) // 7)::int AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_buyers, active_buyers / cohort_size AS retention, count(*) AS task_count,
       sum(total_cost) AS total_cost
FROM tasks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM tasks GROUP BY ALL) USING (cohort_week)
GROUP BY 1, 2, 3
