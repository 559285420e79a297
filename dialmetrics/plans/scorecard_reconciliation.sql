-- Raw log rows beside scored rows per tenant and day, over all days.
WITH sc AS ({scorecard}),
raw_calls AS (SELECT call_center, CAST(call_date AS DATE) AS log_date, COUNT(*)::BIGINT AS n
              FROM call_log WHERE call_date IS NOT NULL GROUP BY ALL),
raw_act AS (SELECT call_center, CAST(event_time AS DATE) AS log_date, COUNT(*)::BIGINT AS n
            FROM agent_log WHERE event_time IS NOT NULL GROUP BY ALL),
scored_calls AS (SELECT call_center, log_date, SUM(total_calls)::BIGINT AS n FROM sc GROUP BY ALL),
scored_act AS (
    SELECT a.call_center, CAST(a.event_time AS DATE) AS log_date, COUNT(*)::BIGINT AS n FROM agent_log a
    WHERE a.event_time IS NOT NULL
      AND EXISTS (SELECT 1 FROM dialer_users u WHERE u.call_center = a.call_center AND u."user" = a."user")
    GROUP BY ALL),
keys AS (SELECT call_center, log_date FROM raw_calls UNION SELECT call_center, log_date FROM raw_act)
SELECT k.call_center, k.log_date, COALESCE(rc.n, 0) AS raw_calls, COALESCE(sc2.n, 0) AS scored_calls,
       COALESCE(ra.n, 0) AS raw_activity, COALESCE(sa.n, 0) AS scored_activity
FROM keys k
LEFT JOIN raw_calls rc USING (call_center, log_date)
LEFT JOIN scored_calls sc2 USING (call_center, log_date)
LEFT JOIN raw_act ra USING (call_center, log_date)
LEFT JOIN scored_act sa USING (call_center, log_date)
