WITH sales AS (
    SELECT call_center, status FROM system_statuses WHERE sale = 'Y'
    UNION SELECT call_center, status FROM campaign_statuses WHERE sale = 'Y'
), outcomes AS (
    SELECT DISTINCT a.* FROM agent_log a
    WHERE event_time >= TIMESTAMP '{day}' AND event_time < TIMESTAMP '{day}' + INTERVAL {days} DAY
      AND "user" IS NOT NULL AND status IS NOT NULL
), flagged AS (
    SELECT o.call_center, o."user" AS agent_id, o.campaign_id, hour(event_time) AS hour, (s.status IS NOT NULL)::INT AS booked
    FROM outcomes o LEFT JOIN sales s ON s.call_center = o.call_center AND s.status = o.status
), rated AS (
    SELECT *, AVG(booked) OVER (PARTITION BY call_center, campaign_id, hour) AS rate FROM flagged
)
SELECT call_center, agent_id, COUNT(*)::BIGINT AS outcomes, SUM(booked)::BIGINT AS booked_calls, SUM(rate) AS expected_bookings,
       CASE WHEN SUM(rate) > 0 THEN SUM(booked) / SUM(rate) END AS booking_index
FROM rated GROUP BY ALL
