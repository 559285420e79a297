-- Every active tenant and day of the range with the scorecard's agents and calls.
WITH sc AS ({scorecard}),
active AS (
    SELECT DISTINCT COALESCE(pr, '') AS call_center FROM registry
    WHERE COALESCE(server_ip, '') <> '' AND COALESCE(activate_report, '') NOT IN ('', 'N')
),
grid AS (
    SELECT call_center, CAST(d AS DATE) AS log_date
    FROM active, generate_series(DATE '{day}', DATE '{day}' + INTERVAL ({days} - 1) DAY, INTERVAL 1 DAY) t(d)
),
per_day AS (SELECT call_center, log_date, COUNT(*)::BIGINT AS agents, SUM(total_calls)::BIGINT AS calls FROM sc GROUP BY ALL)
SELECT g.call_center, g.log_date, COALESCE(p.agents, 0) AS agents, COALESCE(p.calls, 0) AS calls,
       COALESCE(p.agents, 0) > 0 AS has_data
FROM grid g LEFT JOIN per_day p USING (call_center, log_date)
