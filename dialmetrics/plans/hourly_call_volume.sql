-- Calls and dropped calls per tenant and wall-clock hour, over all days.
SELECT call_center, date_trunc('hour', call_date) AS window_start,
       date_trunc('hour', call_date) + INTERVAL 1 HOUR AS window_end,
       COUNT(*)::BIGINT AS calls, COUNT(*) FILTER (WHERE status = 'DROP')::BIGINT AS drops
FROM call_log WHERE call_date IS NOT NULL GROUP BY ALL
