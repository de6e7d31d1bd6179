WITH RECURSIVE edges AS (
    SELECT user_id AS payer, provider_user_id AS payee, sum(j.total_cost) AS weight,
           weight / sum(weight) OVER (PARTITION BY user_id) AS share
    FROM oltp_jobs j JOIN oltp_tasks USING (task_id) JOIN oltp_nodes USING (node_id)
    WHERE j.total_cost > 0 AND user_id <> provider_user_id
    GROUP BY user_id, provider_user_id
), accounts AS (
    SELECT user_id, sum(spent) AS spent, sum(earned) AS earned, count(*) OVER () AS n
    FROM (SELECT payer AS user_id, weight AS spent, 0 AS earned FROM edges UNION ALL SELECT payee, 0, weight FROM edges)
    GROUP BY user_id
), scores AS (
    SELECT 0 AS step, user_id, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, payee, 0.15 / n + 0.85 * (sum(score * share) + any_value(unspent) / n)
    FROM (SELECT *, sum(if(spent = 0, score, 0)) OVER () AS unspent FROM scores JOIN accounts USING (user_id))
    JOIN (SELECT payer, payee, share FROM edges UNION ALL SELECT user_id, user_id, 0 FROM accounts) ON payer = user_id
    WHERE step < 20
    GROUP BY step, payee, n
)
SELECT user_id, score, spent, earned FROM scores JOIN accounts USING (user_id) WHERE step = 20
