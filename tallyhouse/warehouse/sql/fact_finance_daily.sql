SELECT strftime(event_ts, '%Y%m%d')::int AS date_key, user_email, effective_from AS user_from, event_code,
       count(*) AS event_count, sum(amount) AS total_amount
FROM (${extract_finance})
JOIN user_history ON user_nk = user_email AND effective_from <= event_ts AND event_ts < effective_to
WHERE record_type = 'payout' OR event_code IN ('debit', 'credit')
GROUP BY ALL
