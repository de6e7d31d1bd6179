SELECT strptime(date_key::varchar, '%Y%m%d')::date AS full_date, user_name, organization_name,
       if(event_code LIKE 'payout%', 'Provider Payouts', 'Buyer Transactions') AS finance_event_group,
       event_code AS finance_event_code, if(event_code = 'credit', 'inflow', 'outflow') AS flow_direction,
       event_count, total_amount
FROM (${fact_finance_daily})
JOIN user_history ON user_nk = user_email AND effective_from = user_from
