WITH totals AS (
    SELECT provider_email, performance_tier, count(DISTINCT node_code) AS node_count, sum(jobs_count)::bigint AS jobs_count,
           sum(total_runtime_minutes) AS total_runtime_minutes, sum(total_job_cost) AS total_job_cost
    FROM (${fact_job_execution_daily}) JOIN (${dim_node}) ON node_nk = node_code
    GROUP BY ALL
)
SELECT *, total_job_cost / jobs_count AS cost_per_job, rank() OVER (tier ORDER BY total_job_cost DESC) AS rank_in_tier,
       total_job_cost / nullif(sum(total_job_cost) OVER tier, 0) AS tier_share
FROM totals
WINDOW tier AS (PARTITION BY performance_tier)
