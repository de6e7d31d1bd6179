WITH jobs AS (
    SELECT node_code, finished_at::date AS full_date, retry_count,
           (j.status_code = 'failed' OR validation_status_code IS NOT DISTINCT FROM 'invalid')::int AS bad
    FROM oltp_jobs j JOIN oltp_nodes USING (node_id)
    WHERE j.status_code IN ('completed', 'failed') AND finished_at IS NOT NULL
)
SELECT DISTINCT node_code, full_date, count(*) OVER own AS jobs_7d, (sum(bad) OVER own)::bigint AS bad_jobs_7d,
       (sum(retry_count) OVER own)::bigint AS retries_7d, avg(bad) OVER own AS bad_rate,
       avg(bad) OVER (ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING) AS fleet_bad_rate
FROM jobs
WINDOW own AS (PARTITION BY node_code ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)
