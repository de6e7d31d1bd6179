SELECT node_code, count(DISTINCT job_id) AS started_jobs, count(*) FILTER (metric_timestamp IS NULL) AS silent_jobs,
       count(metric_timestamp) AS sample_count,
       count(*) FILTER (metric_timestamp NOT BETWEEN started_at AND coalesce(finished_at, 'infinity')) AS stray_samples
FROM oltp_jobs JOIN oltp_nodes USING (node_id) LEFT JOIN oltp_metrics USING (job_id)
WHERE started_at IS NOT NULL
GROUP BY node_code
