-- Calls of {day} whose login is not on the day's roster, with the reason.
WITH calls AS (
    SELECT * FROM call_log
    WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
), act AS (
    SELECT DISTINCT call_center, "user" FROM agent_log
    WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
), per_login AS (SELECT call_center, "user", COUNT(*)::BIGINT AS calls FROM calls GROUP BY ALL)
SELECT p.call_center, DATE '{day}' AS log_date, p."user" AS agent_id, p.calls,
       CASE WHEN NOT EXISTS (SELECT 1 FROM act a WHERE a.call_center = p.call_center AND a."user" = p."user")
            THEN 'no_activity' ELSE 'no_account' END AS reason
FROM per_login p
WHERE NOT (EXISTS (SELECT 1 FROM act a WHERE a.call_center = p.call_center AND a."user" = p."user")
           AND EXISTS (SELECT 1 FROM dialer_users u WHERE u.call_center = p.call_center AND u."user" = p."user"))
   OR p."user" IS NULL
