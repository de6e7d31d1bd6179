WITH states AS (
    SELECT trim(node_code, ' ') AS code, batch_ts, created_at, price_cpu_hour, price_gpu_hour, price_ram_gb_hour
    FROM feed_nodes
    WHERE node_code || provider_email IS NOT NULL AND created_at IS NOT NULL
      AND status_code IN ('online', 'offline', 'busy') AND cpu_cores > 0 AND ram_gb > 0 AND disk_gb > 0
      AND price_cpu_hour >= 0 AND price_gpu_hour >= 0 AND price_ram_gb_hour >= 0
    QUALIFY row_number() OVER (PARTITION BY code, batch_ts ORDER BY line_id DESC) = 1
), openings AS (
    FROM states
    QUALIFY [price_cpu_hour, price_gpu_hour, price_ram_gb_hour] IS DISTINCT FROM
            lag([price_cpu_hour, price_gpu_hour, price_ram_gb_hour]) OVER (PARTITION BY code ORDER BY batch_ts)
), versions AS (
    SELECT *, row_number() OVER w::int AS version_number, lead(batch_ts) OVER w AS next_start
    FROM openings WINDOW w AS (PARTITION BY code ORDER BY batch_ts)
)
SELECT code AS node_code, version_number, price_cpu_hour, price_gpu_hour, price_ram_gb_hour,
       if(version_number > 1, batch_ts, (
           SELECT min(least(s.created_at, s.batch_ts)) FROM states s
           WHERE s.code = v.code AND (s.batch_ts <= v.next_start OR v.next_start IS NULL)
       )) AS effective_from,
       coalesce(next_start, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS effective_to, next_start IS NULL AS is_current
FROM versions v
