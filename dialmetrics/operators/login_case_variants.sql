-- Log logins with no exact account that match one ignoring case and trailing spaces.
WITH used AS (
    SELECT call_center, 'call_log' AS source, "user", COUNT(*)::BIGINT AS rows FROM call_log
    WHERE "user" IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT call_center, 'agent_log' AS source, "user", COUNT(*)::BIGINT AS rows FROM agent_log
    WHERE "user" IS NOT NULL GROUP BY ALL
), unknown AS (
    SELECT * FROM used u
    WHERE NOT EXISTS (SELECT 1 FROM dialer_users d WHERE d.call_center = u.call_center AND d."user" = u."user")
)
SELECT u.call_center, u.source, u."user", list_sort(list_distinct(list(d."user"))) AS account_users, u.rows
FROM unknown u JOIN dialer_users d
  ON d.call_center = u.call_center AND lower(rtrim(d."user")) = lower(rtrim(u."user"))
GROUP BY u.call_center, u.source, u."user", u.rows
