-- Weekly totals per agent and name (weeks from Monday) with the change from the previous week.
WITH sc AS ({scorecard}), w AS (
    SELECT call_center, agent_id, full_name, CAST(date_trunc('week', log_date) AS DATE) AS week_start,
           COUNT(*)::BIGINT AS days, SUM(total_calls)::BIGINT AS total_calls, SUM(booked_calls)::BIGINT AS booked_calls,
           SUM(round(total_dialer_time * 10000)::BIGINT)::BIGINT AS units
    FROM sc GROUP BY ALL
)
SELECT call_center, agent_id, full_name, week_start, days, total_calls, booked_calls,
       units::DOUBLE / 10000 AS dialer_hours,
       total_calls - lag(total_calls) OVER p AS total_calls_change,
       booked_calls - lag(booked_calls) OVER p AS booked_calls_change,
       (units - lag(units) OVER p)::DOUBLE / 10000 AS dialer_hours_change
FROM w
WINDOW p AS (PARTITION BY call_center, agent_id, full_name ORDER BY week_start)
