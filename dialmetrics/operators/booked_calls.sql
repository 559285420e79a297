-- Bookings per login on {day}, from the activity log.
SELECT call_center, DATE '{day}' AS log_date, "user" AS agent_id, COUNT(*)::BIGINT AS booked_calls
FROM agent_log a
WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND a.status IN (SELECT s.status FROM system_statuses s WHERE s.call_center = a.call_center AND s.sale = 'Y'
                   UNION SELECT s.status FROM campaign_statuses s WHERE s.call_center = a.call_center AND s.sale = 'Y')
GROUP BY ALL
