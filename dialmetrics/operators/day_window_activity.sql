-- Activity log rows of {days} days from {day}, half-open, with their date.
SELECT *, CAST(event_time AS DATE) AS log_date FROM agent_log
WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL {days} DAY
