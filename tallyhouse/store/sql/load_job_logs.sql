WITH ${judged_lines}
SELECT job_ref, log_sequence, message AS log_text, event_timestamp AS created_at
FROM event_lines
WHERE reason IS NULL AND record_type = 'job_log'
QUALIFY row_number() OVER (PARTITION BY job_ref, log_sequence ORDER BY batch_ts DESC, line_id DESC) = 1
