SELECT batch_ts,
       if(record_type IN ('job_metric', 'job_log', 'transaction', 'payout'), record_type, 'unrouted') AS route,
       count(DISTINCT line_id) AS line_count,
       count(DISTINCT trim(CASE record_type WHEN 'job_metric' THEN job_ref WHEN 'job_log' THEN job_ref
                                            WHEN 'transaction' THEN user_email WHEN 'payout' THEN provider_email END,
                           ' ')) AS owner_count,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM feed_operations
GROUP BY ALL
