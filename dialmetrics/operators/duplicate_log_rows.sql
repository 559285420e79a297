-- Groups of fully repeated rows per log, tenant and day.
WITH c AS (SELECT *, COUNT(*) AS copies FROM call_log GROUP BY ALL HAVING COUNT(*) >= 2),
     a AS (SELECT *, COUNT(*) AS copies FROM agent_log GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT 'call_log' AS source, call_center, CAST(call_date AS DATE) AS log_date,
       COUNT(*)::BIGINT AS groups, SUM(copies - 1)::BIGINT AS extra_rows
FROM c GROUP BY ALL
UNION ALL
SELECT 'agent_log' AS source, call_center, CAST(event_time AS DATE) AS log_date,
       COUNT(*)::BIGINT AS groups, SUM(copies - 1)::BIGINT AS extra_rows
FROM a GROUP BY ALL
