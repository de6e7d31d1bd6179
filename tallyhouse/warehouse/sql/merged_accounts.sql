-- user_history after a merge of oltp_users at the time in the one-row table batch. New versions get text keys.
WITH present AS (
    SELECT email AS user_nk, name, role_code AS role, organization_name AS organization, created_at
    FROM (${extract_users})
), backdated AS (
    SELECT h.* REPLACE (
               if(is_current AND count(*) OVER (PARTITION BY user_nk) = 1, least(effective_from, created_at), effective_from)
               AS effective_from
           ),
           name IS NOT NULL AND (user_name, role_code, organization_name) IS DISTINCT FROM (name, role, organization)
               AS differs
    FROM user_history h LEFT JOIN present USING (user_nk)
), judged AS (
    SELECT *, is_current AND differs AND NOT frozen AS closes
    FROM (SELECT *, max(effective_from) OVER (PARTITION BY user_nk) >= (FROM batch) AS frozen FROM backdated)
)
SELECT user_sk::varchar AS user_sk, user_nk, effective_from, user_name, role_code, organization_name,
       if(closes, (FROM batch), effective_to) AS effective_to, is_current AND NOT closes AS is_current
FROM judged
UNION ALL
SELECT user_nk || (FROM batch), user_nk, if(user_nk IN (SELECT user_nk FROM judged), (FROM batch), created_at),
       name, role, organization, TIMESTAMPTZ '9999-12-31 00:00:00+00', true
FROM present
WHERE user_nk NOT IN (SELECT user_nk FROM judged WHERE frozen OR (is_current AND NOT closes))
UNION ALL
SELECT 'unassigned', '__UNASSIGNED_PROVIDER__', TIMESTAMPTZ '1900-01-01 00:00:00+00', 'Unassigned Provider', 'system',
       NULL, TIMESTAMPTZ '9999-12-31 00:00:00+00', true
WHERE '__UNASSIGNED_PROVIDER__' NOT IN (SELECT user_nk FROM judged UNION SELECT user_nk FROM present)
