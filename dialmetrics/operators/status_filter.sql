-- Calls of {day} with status exactly {code}.
SELECT * FROM call_log
WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND status = '{code}'
