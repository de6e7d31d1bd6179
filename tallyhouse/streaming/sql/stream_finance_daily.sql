WITH entries AS (
    SELECT trim(if(record_type = 'payout', provider_email, user_email), ' ') AS email, event_timestamp, amount,
           if(record_type = 'payout', 'payout_', '') || event_code AS code
    FROM feed_operations
    WHERE record_type || ' ' || event_code IN ('transaction debit', 'transaction credit', 'payout pending', 'payout paid')
      AND event_ref IS NOT NULL AND email IS NOT NULL AND event_timestamp IS NOT NULL AND amount > 0
    QUALIFY row_number() OVER (PARTITION BY record_type, event_ref ORDER BY batch_ts DESC, line_id DESC) = 1
), placed AS (
    SELECT *, (SELECT last(organization_name ORDER BY effective_from) FROM user_history
               WHERE user_nk = email AND effective_from <= event_timestamp AND event_timestamp < effective_to) AS found
    FROM entries
)
SELECT event_timestamp::date AS full_date, ifnull(found, 'Unknown') AS organization_name, code AS event_code,
       count(*) AS event_count, sum(amount) AS total_amount
FROM placed
GROUP BY ALL
