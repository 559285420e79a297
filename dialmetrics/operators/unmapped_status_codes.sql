-- Codes used in a log that no lookup of the tenant defines.
WITH used AS (
    SELECT call_center, 'call_log' AS source, status, COUNT(*)::BIGINT AS rows
    FROM call_log WHERE status IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT call_center, 'agent_log' AS source, status, COUNT(*)::BIGINT AS rows
    FROM agent_log WHERE status IS NOT NULL GROUP BY ALL
)
SELECT * FROM used u
WHERE NOT EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = u.call_center AND s.status = u.status)
  AND NOT EXISTS (SELECT 1 FROM campaign_statuses s WHERE s.call_center = u.call_center AND s.status = u.status)
