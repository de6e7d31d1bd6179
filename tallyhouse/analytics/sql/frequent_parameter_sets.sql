WITH RECURSIVE labels AS (
    SELECT DISTINCT task_id, concat(tag_key, '=', tag_value) AS label
    FROM oltp_tasks JOIN (${parameter_members}) USING (parameters_json)
), holdings AS (
    SELECT task_id, []::varchar[] AS held, count(*) OVER () AS all_tasks FROM oltp_tasks
    UNION ALL
    SELECT task_id, held || [label], all_tasks
    FROM holdings JOIN labels USING (task_id)
    WHERE len(held) = 0 OR label > held[-1]
    QUALIFY count(*) OVER (PARTITION BY held, label) >= greatest(5, all_tasks / 100)
)
SELECT array_to_string(held, ' & ') AS tag_set, len(held)::int AS set_size, count(*) AS task_count,
       count(*) / all_tasks AS support, avg(total_cost) AS avg_total_cost,
       avg((status_code = 'failed')::int) AS failed_share
FROM holdings JOIN oltp_tasks USING (task_id)
WHERE len(held) > 0
GROUP BY held, all_tasks
