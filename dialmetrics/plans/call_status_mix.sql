-- Calls per tenant, day and exact status, with distinct agents and share of the day.
WITH g AS (
    SELECT call_center, CAST(call_date AS DATE) AS log_date, status, COUNT(*)::BIGINT AS calls,
           COUNT(DISTINCT "user")::BIGINT AS agents
    FROM call_log WHERE call_date IS NOT NULL GROUP BY ALL
)
SELECT *, calls::DOUBLE / (SUM(calls) OVER (PARTITION BY call_center, log_date))::DOUBLE AS share FROM g
