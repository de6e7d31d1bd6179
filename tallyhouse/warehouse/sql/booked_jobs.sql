-- Each extracted job under each pair of valid versions. outcome_label is null where the fact leaves it out.
SELECT j.* REPLACE (ifnull(p.user_nk, '__UNASSIGNED_PROVIDER__') AS provider_email,
                    ifnull(node_code, '__UNASSIGNED_NODE__') AS node_code),
       b.effective_from AS buyer_from, ifnull(p.effective_from, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS provider_from,
       CASE job_status_code || '/' || validation_status_code
           WHEN 'queued/not_checked' THEN 'Queued'
           WHEN 'running/not_checked' THEN 'Running'
           WHEN 'failed/not_checked' THEN 'Failed'
           WHEN 'completed/valid' THEN 'Completed and valid'
           WHEN 'completed/invalid' THEN 'Completed but invalid'
           WHEN 'completed/not_checked' THEN 'Completed without validation' END AS outcome_label
FROM (${extract_jobs}) j
JOIN user_history b ON b.user_nk = buyer_email AND b.effective_from <= event_ts AND event_ts < b.effective_to
LEFT JOIN user_history p ON p.user_nk = provider_email AND p.effective_from <= event_ts AND event_ts < p.effective_to
