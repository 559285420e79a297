-- Dropped calls per login on {day}.
SELECT call_center, DATE '{day}' AS log_date, "user" AS agent_id, COUNT(*)::BIGINT AS drop_calls
FROM call_log
WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND status = 'DROP'
GROUP BY ALL
