-- Activity of logins without an account, per tenant, day and login.
SELECT call_center, CAST(event_time AS DATE) AS log_date, "user", COUNT(*)::BIGINT AS rows,
       SUM(COALESCE(talk_sec, 0) + COALESCE(wait_sec, 0) + COALESCE(pause_sec, 0)
           + COALESCE(dispo_sec, 0) + COALESCE(dead_sec, 0))::BIGINT AS seconds
FROM agent_log a
WHERE event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dialer_users u WHERE u.call_center = a.call_center AND u."user" = a."user")
GROUP BY ALL
