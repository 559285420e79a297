-- Disconnected-number calls per login on {day}, 0 for logins with calls but none.
SELECT call_center, DATE '{day}' AS log_date, "user" AS agent_id,
       SUM(CASE WHEN status = 'ADC' THEN 1 ELSE 0 END)::BIGINT AS adc_calls
FROM call_log
WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
GROUP BY ALL
