-- The five time sums per tenant, day and login, with hours (NULL sums as 0).
WITH s AS (
    SELECT call_center, CAST(event_time AS DATE) AS log_date, "user" AS agent_id, COUNT(*)::BIGINT AS rows,
           SUM(talk_sec)::BIGINT AS talk_sec, SUM(wait_sec)::BIGINT AS wait_sec, SUM(pause_sec)::BIGINT AS pause_sec,
           SUM(dispo_sec)::BIGINT AS dispo_sec, SUM(dead_sec)::BIGINT AS dead_sec
    FROM agent_log WHERE event_time IS NOT NULL GROUP BY ALL
), t AS (
    SELECT *, COALESCE(talk_sec, 0) + COALESCE(wait_sec, 0) + COALESCE(pause_sec, 0)
              + COALESCE(dispo_sec, 0) + COALESCE(dead_sec, 0) AS total FROM s
)
SELECT call_center, log_date, agent_id, rows, talk_sec, wait_sec, pause_sec, dispo_sec, dead_sec,
       (sign(total) * ((20000 * abs(total) + 3600) // 7200))::DOUBLE / 10000 AS dialer_hours
FROM t
