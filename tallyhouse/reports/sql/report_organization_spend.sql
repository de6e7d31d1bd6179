WITH debits AS (
    SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, user_email, total_amount, earlier, present
    FROM (${fact_finance_daily})
    JOIN (
        SELECT user_nk, effective_from, ifnull(organization_name, 'Independent') AS earlier,
               first(earlier) OVER (PARTITION BY user_nk ORDER BY effective_from DESC) AS present
        FROM user_history
    ) ON user_nk = user_email AND effective_from = user_from
    WHERE event_code = 'debit'
)
SELECT month, organization_name, ifnull(w.spend, 0) AS spend_as_was, ifnull(i.spend, 0) AS spend_as_is,
       ifnull(w.buyers, 0) AS buyers_as_was, ifnull(i.buyers, 0) AS buyers_as_is
FROM (SELECT month, earlier AS organization_name, sum(total_amount) AS spend, count(DISTINCT user_email) AS buyers
      FROM debits GROUP BY ALL) w
FULL JOIN (SELECT month, present AS organization_name, sum(total_amount) AS spend, count(DISTINCT user_email) AS buyers
           FROM debits GROUP BY ALL) i USING (month, organization_name)
