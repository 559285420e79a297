WITH sales AS (
    SELECT call_center, status FROM system_statuses WHERE sale = 'Y'
    UNION SELECT call_center, status FROM campaign_statuses WHERE sale = 'Y'
), bookings AS (
    SELECT DISTINCT a.call_center, a.agent_log_id, a."user" AS agent_id, a.lead_id,
           a.event_time + to_seconds(GREATEST(COALESCE(pause_sec, 0), 0) + GREATEST(COALESCE(wait_sec, 0), 0)
               + GREATEST(COALESCE(talk_sec, 0), 0) + GREATEST(COALESCE(dispo_sec, 0), 0)
               + GREATEST(COALESCE(dead_sec, 0), 0)) AS booked_at
    FROM agent_log a JOIN sales s ON s.call_center = a.call_center AND s.status = a.status
    WHERE a.event_time IS NOT NULL
)
SELECT b.call_center, b.agent_log_id, b.agent_id, b.lead_id, b.booked_at,
       c.call_date AS called_at, c.uniqueid, c."user" AS call_agent_id
FROM bookings b
LEFT JOIN call_log c ON c.call_center = b.call_center AND c.lead_id = b.lead_id AND c.call_date <= b.booked_at
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY b.call_center, b.agent_log_id
    ORDER BY c.call_date DESC NULLS LAST, c.uniqueid DESC NULLS LAST, c."user" DESC NULLS LAST
) = 1
