WITH keyed AS (
    SELECT entity, batch_ts, line,
           CASE entity WHEN 'users' THEN ['email'] WHEN 'nodes' THEN ['node_code'] WHEN 'tasks' THEN ['task_ref']
                       WHEN 'jobs' THEN ['job_ref'] WHEN 'job_metric' THEN ['job_ref', 'event_timestamp']
                       WHEN 'job_log' THEN ['job_ref', 'event_ref'] ELSE ['event_ref'] END AS names
    FROM (${entity_lines})
), keys AS (
    SELECT entity, batch_ts,
           list_transform(names, lambda n: trim(json_extract_string(line, n), if(n = 'event_ref', '', ' '))) AS key,
           count(*) AS copies,
           count(DISTINCT json_merge_patch(line, '{"line_id": null, "' || array_to_string(names, '": null, "') || '": null}'))
               AS variants
    FROM keyed
    GROUP BY 1, 2, 3
)
SELECT entity, batch_ts, sum(copies)::bigint AS row_count, count(*) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys
FROM keys
WHERE list_count(key) = len(key)
GROUP BY ALL
