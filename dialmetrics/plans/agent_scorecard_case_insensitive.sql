-- Daily scorecard of {day} with logins and codes compared as lower(rtrim(x)).
WITH act AS (
    SELECT *, lower(rtrim("user")) AS k, lower(rtrim(status)) AS sk FROM agent_log
    WHERE event_time >= TIMESTAMP '{day} 00:00:00' AND event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
), calls AS (
    SELECT *, lower(rtrim("user")) AS k, lower(rtrim(status)) AS sk FROM call_log
    WHERE call_date >= TIMESTAMP '{day} 00:00:00' AND call_date < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
), users AS (
    SELECT *, lower(rtrim("user")) AS k, MIN("user") OVER (PARTITION BY call_center, lower(rtrim("user"))) AS agent_id
    FROM dialer_users
), roster AS (
    SELECT DISTINCT act.call_center, act.k, u.agent_id, u.full_name
    FROM act JOIN users u ON act.call_center = u.call_center AND act.k = u.k
), total AS (
    SELECT call_center, k, COUNT(*)::BIGINT AS n FROM calls GROUP BY ALL
), human AS (
    SELECT call_center, k, COUNT(*)::BIGINT AS n FROM calls c
    WHERE EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center
                  AND lower(rtrim(s.status)) = c.sk AND s.human_answered = 'Y')
    GROUP BY ALL
), drops AS (
    SELECT call_center, k, COUNT(*)::BIGINT AS n FROM calls WHERE sk = 'drop' GROUP BY ALL
), booked AS (
    SELECT call_center, k, COUNT(*)::BIGINT AS n FROM act a
    WHERE EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = a.call_center
                  AND lower(rtrim(s.status)) = a.sk AND s.sale = 'Y')
       OR EXISTS (SELECT 1 FROM campaign_statuses s WHERE s.call_center = a.call_center
                  AND lower(rtrim(s.status)) = a.sk AND s.sale = 'Y')
    GROUP BY ALL
), machine AS (
    SELECT call_center, k, COUNT(*)::BIGINT AS n FROM act WHERE sk = 'a' GROUP BY ALL
), adc AS (
    SELECT call_center, k, SUM(CASE WHEN sk = 'adc' THEN 1 ELSE 0 END)::BIGINT AS n FROM calls GROUP BY ALL
), wait AS (
    SELECT call_center, k, SUM(wait_sec)::BIGINT AS s, COUNT(wait_sec)::BIGINT AS n FROM act GROUP BY ALL
), dialer AS (
    SELECT a.call_center, a.k,
           (SUM(talk_sec) + SUM(wait_sec) + SUM(pause_sec) + SUM(dispo_sec) + SUM(dead_sec))::BIGINT AS s
    FROM act a JOIN users u ON a.call_center = u.call_center AND a.k = u.k
    GROUP BY ALL
)
SELECT r.call_center, r.agent_id, r.full_name,
       COALESCE(total.n, 0) AS total_calls,
       COALESCE(human.n, 0) AS human_answered_calls,
       COALESCE(drops.n, 0) AS drop_calls,
       COALESCE(booked.n, 0) AS booked_calls,
       COALESCE(machine.n, 0) AS answering_machine_calls,
       COALESCE(adc.n, 0) AS adc_calls,
       COALESCE(CASE WHEN wait.n > 0 THEN
           (sign(wait.s) * ((20000 * abs(wait.s) + wait.n) // (2 * wait.n)))::DOUBLE / 10000 END, 0) AS average_wait_sec,
       DATE '{day}' AS log_date,
       COALESCE((sign(dialer.s) * ((20000 * abs(dialer.s) + 3600) // 7200))::DOUBLE / 10000, 0) AS total_dialer_time
FROM roster r
LEFT JOIN total USING (call_center, k)
LEFT JOIN human USING (call_center, k)
LEFT JOIN drops USING (call_center, k)
LEFT JOIN booked USING (call_center, k)
LEFT JOIN machine USING (call_center, k)
LEFT JOIN adc USING (call_center, k)
LEFT JOIN wait USING (call_center, k)
LEFT JOIN dialer USING (call_center, k)
