SELECT node_code AS node_nk,
       CASE WHEN 'H100' IN model THEN 'Hopper' WHEN 'A100' IN model THEN 'Ampere Datacenter'
            WHEN 'RTX' IN model THEN 'RTX Professional' WHEN model = 'CPU_ONLY' THEN 'CPU Only'
            ELSE 'Other GPU' END AS gpu_family_name,
       model AS gpu_model, cpu_cores, ram_gb, ifnull(gpu_vram_gb, 0) AS gpu_vram_gb, disk_gb,
       CASE WHEN cpu_cores >= 64 OR 'H100' IN model THEN 'premium' WHEN cpu_cores >= 32 OR 'A100' IN model THEN 'standard'
            ELSE 'entry' END AS performance_tier,
       CASE WHEN price_gpu_hour >= 5 OR price_cpu_hour >= 2.5 THEN 'high'
            WHEN price_gpu_hour >= 3 OR price_cpu_hour >= 1.5 THEN 'medium' ELSE 'low' END AS price_band
FROM (SELECT *, ifnull(gpu_model, 'CPU_ONLY') AS model FROM oltp_nodes)
UNION ALL
SELECT '__UNASSIGNED_NODE__', NULL, 'UNASSIGNED', 0, 0, 0, 0, 'unassigned', 'unassigned'
WHERE '__UNASSIGNED_NODE__' NOT IN (SELECT node_code FROM oltp_nodes)
