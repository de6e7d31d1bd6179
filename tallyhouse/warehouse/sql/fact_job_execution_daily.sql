SELECT * EXCLUDE (means), means[1]::decimal(10, 2) AS avg_cpu_usage, means[2]::decimal(10, 2) AS avg_gpu_usage,
       means[3]::decimal(10, 2) AS avg_memory_usage
FROM (
    SELECT strftime(event_ts, '%Y%m%d')::int AS date_key, buyer_email, buyer_from, provider_email, provider_from,
           node_code, workload_nk, outcome_label, count(*) AS jobs_count,
           round(sum(runtime_minutes), 2) AS total_runtime_minutes, sum(cpu_cost) AS total_cpu_cost,
           sum(gpu_cost) AS total_gpu_cost, sum(total_job_cost) AS total_job_cost,
           list_transform([sum(avg_cpu_usage), sum(avg_gpu_usage), sum(avg_memory_usage)],
                          lambda s: sign(s) * (((200 * abs(s))::hugeint + count(*)) // (2 * count(*))) * 0.01) AS means
    FROM (${booked_jobs})
    WHERE outcome_label IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
