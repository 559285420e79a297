-- Call log rows of {days} days from {day}, half-open, with their date.
SELECT *, CAST(call_date AS DATE) AS log_date FROM call_log
WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL {days} DAY
