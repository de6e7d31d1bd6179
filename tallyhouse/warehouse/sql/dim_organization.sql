SELECT organization_name, known IS NULL AS is_new, count(email) AS user_count
FROM (SELECT DISTINCT organization_name, true AS known FROM user_history WHERE organization_name IS NOT NULL)
FULL JOIN (${extract_users}) USING (organization_name)
GROUP BY ALL
