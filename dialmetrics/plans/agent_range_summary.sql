-- One scorecard row per agent and name over [{start}, {end}).
WITH act AS (
    SELECT * FROM agent_log WHERE event_time >= TIMESTAMP '{start}' AND event_time < TIMESTAMP '{end}'
), calls AS (
    SELECT * FROM call_log WHERE call_date >= TIMESTAMP '{start}' AND call_date < TIMESTAMP '{end}'
), roster AS (
    SELECT DISTINCT act.call_center, act."user" AS agent_id, u.full_name
    FROM act JOIN dialer_users u ON act.call_center = u.call_center AND act."user" = u."user"
), total AS (SELECT call_center, "user" AS agent_id, COUNT(*)::BIGINT AS n FROM calls GROUP BY ALL
), human AS (
    SELECT call_center, "user" AS agent_id, COUNT(*)::BIGINT AS n FROM calls c
    WHERE EXISTS (SELECT 1 FROM system_statuses s
                  WHERE s.call_center = c.call_center AND s.status = c.status AND s.human_answered = 'Y')
    GROUP BY ALL
), drops AS (SELECT call_center, "user" AS agent_id, COUNT(*)::BIGINT AS n FROM calls WHERE status = 'DROP' GROUP BY ALL
), booked AS (
    SELECT call_center, "user" AS agent_id, COUNT(*)::BIGINT AS n FROM act a
    WHERE EXISTS (SELECT 1 FROM system_statuses s
                  WHERE s.call_center = a.call_center AND s.status = a.status AND s.sale = 'Y')
       OR EXISTS (SELECT 1 FROM campaign_statuses s
                  WHERE s.call_center = a.call_center AND s.status = a.status AND s.sale = 'Y')
    GROUP BY ALL
), machine AS (SELECT call_center, "user" AS agent_id, COUNT(*)::BIGINT AS n FROM act WHERE status = 'A' GROUP BY ALL
), adc AS (
    SELECT call_center, "user" AS agent_id, SUM(CASE WHEN status = 'ADC' THEN 1 ELSE 0 END)::BIGINT AS n
    FROM calls GROUP BY ALL
), wait AS (
    SELECT call_center, "user" AS agent_id, SUM(wait_sec)::BIGINT AS s, COUNT(wait_sec)::BIGINT AS n,
           COUNT(DISTINCT CAST(event_time AS DATE))::BIGINT AS days_active
    FROM act GROUP BY ALL
), dialer AS (
    SELECT a.call_center, a."user" AS agent_id,
           (SUM(talk_sec) + SUM(wait_sec) + SUM(pause_sec) + SUM(dispo_sec) + SUM(dead_sec))::BIGINT AS s
    FROM act a JOIN dialer_users u ON a.call_center = u.call_center AND a."user" = u."user"
    GROUP BY ALL
)
SELECT r.call_center, r.agent_id, r.full_name,
       COALESCE(total.n, 0) AS total_calls, COALESCE(human.n, 0) AS human_answered_calls,
       COALESCE(drops.n, 0) AS drop_calls, COALESCE(booked.n, 0) AS booked_calls,
       COALESCE(machine.n, 0) AS answering_machine_calls, COALESCE(adc.n, 0) AS adc_calls,
       COALESCE(CASE WHEN wait.n > 0 THEN
           (sign(wait.s) * ((20000 * abs(wait.s) + wait.n) // (2 * wait.n)))::DOUBLE / 10000 END, 0) AS average_wait_sec,
       COALESCE((sign(dialer.s) * ((20000 * abs(dialer.s) + 3600) // 7200))::DOUBLE / 10000, 0) AS total_dialer_time,
       wait.days_active
FROM roster r
LEFT JOIN total USING (call_center, agent_id) LEFT JOIN human USING (call_center, agent_id)
LEFT JOIN drops USING (call_center, agent_id) LEFT JOIN booked USING (call_center, agent_id)
LEFT JOIN machine USING (call_center, agent_id) LEFT JOIN adc USING (call_center, agent_id)
LEFT JOIN wait USING (call_center, agent_id) LEFT JOIN dialer USING (call_center, agent_id)
