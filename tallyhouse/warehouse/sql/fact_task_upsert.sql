WITH ${merge_pairs}, both_runs AS (
    SELECT *, 'stale' AS action FROM (${fact_task_daily})
    UNION ALL
    SELECT *, 'inserted' FROM (WITH ${loaded_records} FROM (${fact_task_daily}))
), merged AS (
    SELECT * EXCLUDE (action), if(count(*) = 2, 'unchanged', min(action)) AS action FROM both_runs GROUP BY ALL
)
SELECT * REPLACE (if(count(*) OVER same_key = 2, 'updated', action) AS action)
FROM merged
WINDOW same_key AS (PARTITION BY date_key, buyer_email, buyer_from, workload_nk, status_code)
QUALIFY merged.action = min(merged.action) OVER same_key
