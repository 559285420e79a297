-- Effective flags per tenant and code.
WITH codes AS (
    SELECT call_center, status FROM system_statuses
    UNION
    SELECT call_center, status FROM campaign_statuses
)
SELECT c.call_center, c.status,
       EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center AND s.status = c.status
               AND s.human_answered = 'Y') AS human_answered,
       EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center AND s.status = c.status
               AND s.sale = 'Y')
       OR EXISTS (SELECT 1 FROM campaign_statuses s WHERE s.call_center = c.call_center AND s.status = c.status
               AND s.sale = 'Y') AS sale,
       EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center AND s.status = c.status) AS in_system
FROM codes c
