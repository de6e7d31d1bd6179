SELECT record_type, event_ref, l.created_at AS event_ts, email AS user_email,
       if(record_type = 'payout', if(event_code = 'pending', 'payout_pending', 'payout_paid'), event_code) AS event_code,
       amount
FROM oltp_ledger l JOIN oltp_users USING (user_id)
WHERE record_type IN ('transaction', 'payout')
