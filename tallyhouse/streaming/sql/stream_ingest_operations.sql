SELECT if(record_type IN ('job_metric', 'job_log', 'transaction', 'payout') AND event_timestamp IS NOT NULL,
          record_type, 'unrouted') AS route,
       event_timestamp::date AS event_date, count(*) AS line_count,
       sum(ifnull(length(message), 0))::bigint AS message_chars, sum(ifnull(amount, 0)) AS total_amount
FROM (SELECT DISTINCT * FROM feed_operations)
GROUP BY ALL
