WITH ${merge_pairs}, touched AS (
    SELECT strftime(unnest([new.created_at, coalesce(old.created_at, new.created_at)]), '%Y%m%d')::int
    FROM ledger_pairs WHERE new IS NOT NULL AND new IS DISTINCT FROM old
)
SELECT *, date_key IN (FROM touched) AS date_replaced FROM (WITH ${loaded_records} FROM (${fact_finance_daily}))
