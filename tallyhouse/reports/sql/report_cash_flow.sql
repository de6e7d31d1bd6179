WITH fact AS (${view_finance}), daily AS (
    SELECT full_date,
           coalesce(sum(total_amount) FILTER (finance_event_code = 'debit'), 0) AS debit_amount,
           coalesce(sum(total_amount) FILTER (finance_event_code = 'credit'), 0) AS credit_amount,
           coalesce(sum(total_amount) FILTER (finance_event_code = 'payout_pending'), 0) AS payout_pending_amount,
           coalesce(sum(total_amount) FILTER (finance_event_code = 'payout_paid'), 0) AS payout_paid_amount
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::date AS full_date FROM fact)
    LEFT JOIN fact USING (full_date)
    GROUP BY full_date
)
SELECT *, debit_amount + payout_pending_amount + payout_paid_amount AS outflow, credit_amount - outflow AS net_flow,
       sum(debit_amount) OVER trailing_week AS debit_7d,
       sum(payout_pending_amount + payout_paid_amount) OVER trailing_week AS payout_7d,
       sum(debit_amount - payout_pending_amount - payout_paid_amount) OVER (ORDER BY full_date) AS charges_less_payouts
FROM daily
WINDOW trailing_week AS (ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)
