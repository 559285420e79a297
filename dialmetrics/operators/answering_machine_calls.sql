-- Answering-machine outcomes per login on {day}, from the activity log.
SELECT call_center, DATE '{day}' AS log_date, "user" AS agent_id, COUNT(*)::BIGINT AS answering_machine_calls
FROM agent_log
WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND status = 'A'
GROUP BY ALL
