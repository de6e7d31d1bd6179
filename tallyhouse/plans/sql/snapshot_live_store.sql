SELECT *, 1 AS store_version, 2 AS latest_version
FROM (
    SELECT 'users' AS extract_name, count(*) AS row_count FROM (${extract_users})
    UNION ALL SELECT 'nodes', count(*) FROM (${extract_nodes})
    UNION ALL SELECT 'tasks', count(*) FROM (${extract_tasks})
    UNION ALL SELECT 'jobs', count(*) FROM (${extract_jobs})
    UNION ALL SELECT 'finance', count(*) FROM (${extract_finance})
)
