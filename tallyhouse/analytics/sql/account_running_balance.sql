WITH balances AS (
    SELECT entry_id, user_id, created_at, if(event_code = 'debit', -amount, amount) AS signed_amount,
           sum(signed_amount) OVER (PARTITION BY user_id ORDER BY created_at, entry_id) AS balance_after
    FROM oltp_ledger WHERE record_type = 'transaction' AND event_code IN ('credit', 'debit')
)
SELECT *, min(balance_after) OVER so_far AS lowest_balance,
       balance_after < 0 AND lag(balance_after, 1, 0) OVER so_far >= 0 AS turned_negative
FROM balances
WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at, entry_id)
