SELECT node_code, email AS provider_email, cpu_cores, ram_gb, disk_gb, ifnull(gpu_model, 'CPU_ONLY') AS gpu_model,
       ifnull(gpu_vram_gb, 0) AS gpu_vram_gb, price_cpu_hour, price_gpu_hour, price_ram_gb_hour
FROM oltp_nodes JOIN oltp_users ON user_id = provider_user_id
