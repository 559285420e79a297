-- Dialer hours per roster entry on {day}: sums over activity joined to every account row.
WITH act AS (
    SELECT * FROM agent_log
    WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
), roster AS (
    SELECT DISTINCT act.call_center, act."user" AS agent_id, u.full_name
    FROM act JOIN dialer_users u ON act.call_center = u.call_center AND act."user" = u."user"
), dialer AS (
    SELECT a.call_center, a."user" AS agent_id,
           (SUM(talk_sec) + SUM(wait_sec) + SUM(pause_sec) + SUM(dispo_sec) + SUM(dead_sec))::BIGINT AS s
    FROM act a JOIN dialer_users u ON a.call_center = u.call_center AND a."user" = u."user"
    GROUP BY ALL
)
SELECT r.call_center, DATE '{day}' AS log_date, r.agent_id, r.full_name,
       (sign(d.s) * ((20000 * abs(d.s) + 3600) // 7200))::DOUBLE / 10000 AS total_dialer_time
FROM roster r JOIN dialer d ON r.call_center = d.call_center AND r.agent_id = d.agent_id
