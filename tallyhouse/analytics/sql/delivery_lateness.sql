WITH deliveries AS (SELECT DISTINCT batch_ts FROM feed_operations)
SELECT batch_ts, record_type, count(DISTINCT line_id) AS line_count,
       if(previous_ts IS NULL, NULL, count(DISTINCT line_id) FILTER (event_timestamp < previous_ts)) AS late_lines,
       count(DISTINCT line_id) FILTER (event_timestamp > batch_ts) AS future_lines,
       count(DISTINCT event_timestamp::date) AS dates_touched, min(event_timestamp) AS oldest_event
FROM feed_operations
JOIN (SELECT batch_ts, (SELECT max(batch_ts) FROM deliveries WHERE batch_ts < d.batch_ts) AS previous_ts FROM deliveries d)
    USING (batch_ts)
WHERE event_timestamp IS NOT NULL AND record_type IN ('job_metric', 'job_log', 'transaction', 'payout')
GROUP BY batch_ts, record_type, previous_ts
