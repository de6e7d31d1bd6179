WITH batch AS (SELECT TIMESTAMPTZ '2026-02-01 00:00:00+00'), accounts AS (${merged_accounts})
SELECT table_name, count(identity) AS row_count, sum(items)::bigint AS item_count, sum(amount) AS total_amount
FROM (WITH user_history AS (FROM accounts) FROM (${warehouse_rows}))
GROUP BY table_name
