-- Human-answered calls per login on {day}.
SELECT call_center, DATE '{day}' AS log_date, "user" AS agent_id, COUNT(*)::BIGINT AS human_answered_calls
FROM call_log c
WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND c.status IN (SELECT s.status FROM system_statuses s
                   WHERE s.call_center = c.call_center AND s.human_answered = 'Y')
GROUP BY ALL
