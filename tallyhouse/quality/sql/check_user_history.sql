WITH versions AS (
    SELECT *, max(effective_to) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
           lead(user_sk) OVER in_order IS NULL AS is_last,
           count(*) FILTER (is_current) OVER (PARTITION BY user_nk) AS currents
    FROM user_history WINDOW in_order AS (PARTITION BY user_nk ORDER BY effective_from, user_sk)
)
SELECT user_sk, problem, user_nk, effective_from
FROM (
    SELECT *, 'empty_interval' AS problem FROM versions WHERE effective_to <= effective_from
    UNION ALL SELECT *, 'overlap' FROM versions WHERE effective_from < reach
    UNION ALL SELECT *, 'gap' FROM versions WHERE effective_from > reach
    UNION ALL SELECT *, 'several_current' FROM versions WHERE is_current AND currents > 1
    UNION ALL SELECT *, 'no_current' FROM versions WHERE is_last AND currents = 0
    UNION ALL SELECT *, 'flag_mismatch' FROM versions WHERE is_current <> (effective_to = '9999-12-31 00:00:00+00')
)
