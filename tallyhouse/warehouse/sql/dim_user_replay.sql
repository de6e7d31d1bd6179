WITH states AS (
    SELECT trim(email, ' ') AS user_nk, batch_ts, created_at, name AS user_name, role_code,
           if(organization <> '', organization, 'Independent') AS organization_name
    FROM feed_users
    WHERE email || name || role_code IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_nk, batch_ts ORDER BY line_id DESC) = 1
), openings AS (
    FROM states
    QUALIFY [user_name, role_code, organization_name] IS DISTINCT FROM
            lag([user_name, role_code, organization_name]) OVER (PARTITION BY user_nk ORDER BY batch_ts)
), versions AS (
    SELECT *, row_number() OVER w::int AS version_number, lead(batch_ts) OVER w AS next_start
    FROM openings WINDOW w AS (PARTITION BY user_nk ORDER BY batch_ts)
)
SELECT user_nk, version_number, user_name, role_code, organization_name,
       if(version_number > 1, batch_ts, (
           SELECT min(least(s.created_at, s.batch_ts)) FROM states s
           WHERE s.user_nk = v.user_nk AND (s.batch_ts <= v.next_start OR v.next_start IS NULL)
       )) AS effective_from,
       coalesce(next_start, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS effective_to, next_start IS NULL AS is_current
FROM versions v
