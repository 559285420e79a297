WITH calls AS (
    SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM (SELECT DISTINCT * FROM call_log) WHERE call_date IS NOT NULL
), listed AS (
    SELECT call_center, digits, MIN(call_date) AS opted_out_at FROM calls WHERE status = 'DNC' AND digits <> '' GROUP BY ALL
)
SELECT l.call_center, l.digits AS phone_number, l.opted_out_at, COUNT(c.call_date)::BIGINT AS calls_after, MAX(c.call_date) AS last_call_after
FROM listed l LEFT JOIN calls c ON c.call_center = l.call_center AND c.digits = l.digits AND c.call_date > l.opted_out_at
GROUP BY ALL
