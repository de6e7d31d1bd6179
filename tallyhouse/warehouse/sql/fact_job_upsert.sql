WITH ${merge_pairs}, merged AS (
    SELECT date_key, coalesce(n.jobs_count, o.jobs_count) AS jobs, coalesce(n.total_job_cost, o.total_job_cost) AS cost,
           CASE WHEN o.jobs_count IS NULL THEN 'inserted' WHEN n.jobs_count IS NULL THEN 'stale'
                WHEN n = o THEN 'unchanged' ELSE 'updated' END AS action
    FROM (${fact_job_execution_daily}) o
    FULL JOIN (WITH ${loaded_records} FROM (${fact_job_execution_daily})) n
        USING (date_key, buyer_email, buyer_from, provider_email, provider_from, node_code, workload_nk, outcome_label)
)
SELECT date_key, count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged, count(*) FILTER (action = 'stale') AS stale,
       sum(jobs)::bigint AS jobs_count, sum(cost) AS total_job_cost,
       sum(if(action = 'stale', jobs, 0))::bigint AS stale_jobs, sum(if(action = 'stale', cost, 0)) AS stale_cost
FROM merged
GROUP BY date_key
