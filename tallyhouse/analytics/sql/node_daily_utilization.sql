WITH runs AS (
    SELECT node_code, started_at, coalesce(finished_at, TIMESTAMPTZ '2026-02-01 00:00:00+00') AS ended_at,
           unnest(range(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS midnight
    FROM oltp_jobs JOIN oltp_nodes USING (node_id)
    WHERE ended_at > started_at
), steps AS (
    SELECT node_code, midnight::date AS full_date, unnest([1, -1]) AS step,
           epoch_us(unnest([greatest(started_at, midnight), least(ended_at, midnight + INTERVAL 1 DAY)])) AS micros
    FROM runs
), spans AS (
    SELECT *, sum(step) OVER so_far AS jobs, (lead(micros) OVER so_far - micros) / 1e6 AS seconds
    FROM steps WINDOW so_far AS (PARTITION BY node_code, full_date ORDER BY micros)
)
SELECT node_code, full_date, count(*) // 2 AS job_count, sum(jobs * seconds) AS job_seconds,
       sum(seconds) FILTER (jobs > 0) AS busy_seconds, max(jobs)::bigint AS peak_jobs
FROM spans
GROUP BY ALL
