-- The rows of the first warehouse load, and those that a load after the feeds would make afresh.
${merge_pairs}, first_accounts AS (
    WITH batch AS (SELECT TIMESTAMPTZ '2026-02-01 00:00:00+00') FROM (${merged_accounts})
), second_accounts AS (
    WITH batch AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00'), user_history AS (FROM first_accounts), ${loaded_records}
    FROM (${merged_accounts})
), first_run AS MATERIALIZED (
    WITH user_history AS (FROM first_accounts) FROM (${warehouse_rows})
), second_run AS MATERIALIZED (
    WITH user_history AS (FROM second_accounts), ${loaded_records} FROM (${warehouse_rows})
)
