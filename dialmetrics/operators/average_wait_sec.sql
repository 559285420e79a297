-- Mean non-NULL wait per login on {day}, half away from zero to 4 places.
WITH w AS (
    SELECT call_center, "user" AS agent_id, SUM(wait_sec)::BIGINT AS s, COUNT(wait_sec)::BIGINT AS n
    FROM agent_log
    WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT call_center, DATE '{day}' AS log_date, agent_id,
       CASE WHEN n > 0 THEN (sign(s) * ((20000 * abs(s) + n) // (2 * n)))::DOUBLE / 10000 END AS average_wait_sec
FROM w
