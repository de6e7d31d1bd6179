WITH batch AS (SELECT TIMESTAMPTZ '2026-02-01 00:00:00+00')
SELECT * EXCLUDE (user_sk) FROM (${merged_accounts})
