-- Agents with activity on {day} and an account, one row per distinct name.
SELECT DISTINCT a.call_center, DATE '{day}' AS log_date, a."user" AS agent_id, u.full_name
FROM agent_log a JOIN dialer_users u ON a.call_center = u.call_center AND a."user" = u."user"
WHERE a.event_time >= TIMESTAMP '{day} 00:00:00' AND a.event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
