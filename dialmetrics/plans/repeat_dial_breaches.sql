-- Numbers called more than {cap} times within 168 hours.
WITH calls AS (
    SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM call_log)
    WHERE phone_number IS NOT NULL AND call_date IS NOT NULL
), counted AS (
    SELECT a.call_center, a.phone_number, a.call_date, a.id, count(*)::BIGINT AS n
    FROM calls a JOIN calls b ON a.call_center = b.call_center AND a.phone_number = b.phone_number
         AND b.call_date > a.call_date - INTERVAL 168 HOUR AND b.call_date <= a.call_date
    GROUP BY ALL
)
SELECT call_center, phone_number, max(n) AS most_calls, count(*)::BIGINT AS breach_calls, min(call_date) AS first_breach
FROM counted WHERE n > {cap} GROUP BY ALL
