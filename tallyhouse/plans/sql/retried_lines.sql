-- A retry ends with the lines accepted that one batch of all deliveries accepts. A line had to wait if its
-- parent was not known by its own delivery; "since" is the delivery from which a key is known.
WITH ${judged_lines}, users AS (
    SELECT email AS parent_key, min(since) AS since FROM (
        SELECT email, '-infinity'::timestamptz AS since FROM oltp_users
        UNION ALL SELECT email, batch_ts FROM user_lines WHERE reason IS NULL
    ) GROUP BY ALL
), tasks AS (
    SELECT task_ref AS parent_key, min(since) AS since FROM (
        SELECT task_ref, '-infinity'::timestamptz AS since FROM oltp_tasks
        UNION ALL SELECT task_ref, batch_ts FROM task_lines JOIN users ON parent_key = buyer_email AND since <= batch_ts
        WHERE reason IS NULL
    ) GROUP BY ALL
), jobs AS (
    SELECT job_ref AS parent_key, min(since) AS since FROM (
        SELECT job_ref, '-infinity'::timestamptz AS since FROM oltp_jobs
        UNION ALL SELECT job_ref, batch_ts FROM job_lines JOIN tasks ON parent_key = task_ref AND since <= batch_ts
        WHERE reason IS NULL
    ) GROUP BY ALL
), lines AS (
    SELECT 'feed_nodes' AS feed, line_id, batch_ts, reason, [node_code] AS key, 'users' AS parent, provider_email AS parent_key
    FROM node_lines
    UNION ALL SELECT 'feed_tasks', line_id, batch_ts, reason, [task_ref], 'users', buyer_email FROM task_lines
    UNION ALL SELECT 'feed_jobs', line_id, batch_ts, reason, [job_ref], 'tasks', task_ref FROM job_lines
    UNION ALL SELECT 'feed_operations', line_id, batch_ts, reason,
           CASE record_type WHEN 'job_metric' THEN [record_type, job_ref, event_timestamp::varchar]
                            WHEN 'job_log' THEN [record_type, job_ref, log_sequence::varchar]
                            ELSE [record_type, event_ref] END,
           if(record_type LIKE 'job%', 'jobs', 'users'), if(record_type LIKE 'job%', job_ref, email)
    FROM event_lines
), parents AS (
    SELECT 'users' AS parent, * FROM users UNION ALL SELECT 'tasks', * FROM tasks UNION ALL SELECT 'jobs', * FROM jobs
)
SELECT feed, line_id, batch_ts, parent_key,
       CASE WHEN reason IS NOT NULL THEN 'waiting'
            WHEN row_number() OVER (PARTITION BY feed, key, reason ORDER BY batch_ts DESC, line_id DESC) > 1 THEN 'superseded'
            ELSE 'applied' END AS outcome
FROM lines LEFT JOIN parents USING (parent, parent_key)
WHERE coalesce(reason, 'unknown_parent') = 'unknown_parent'
QUALIFY since IS NULL OR since > batch_ts
