WITH counts AS (
    SELECT 'call_log' AS source, call_center, CAST(call_date AS DATE) AS day, COUNT(*) AS n FROM call_log GROUP BY ALL
    UNION ALL
    SELECT 'agent_log', call_center, CAST(event_time AS DATE), COUNT(*) FROM agent_log GROUP BY ALL
), grid AS (
    SELECT source, call_center, CAST(DATE '{day}' + CAST(i AS INTEGER) AS DATE) AS log_date
    FROM (VALUES ('call_log'), ('agent_log')) s(source), (SELECT DISTINCT call_center FROM counts), range({days}) r(i)
), compared AS (
    SELECT g.*,
           COALESCE((SELECT SUM(n) FROM counts c WHERE c.source = g.source AND c.call_center = g.call_center AND c.day = g.log_date), 0) AS row_count,
           [COALESCE((SELECT SUM(n) FROM counts c WHERE c.source = g.source AND c.call_center = g.call_center AND c.day = g.log_date - 7), 0),
            COALESCE((SELECT SUM(n) FROM counts c WHERE c.source = g.source AND c.call_center = g.call_center AND c.day = g.log_date - 14), 0),
            COALESCE((SELECT SUM(n) FROM counts c WHERE c.source = g.source AND c.call_center = g.call_center AND c.day = g.log_date - 21), 0)] AS earlier
    FROM grid g
)
SELECT source, call_center, log_date, row_count::BIGINT AS row_count, list_sort(earlier)[2]::BIGINT AS expected_rows,
       list_sort(earlier)[2] >= {least} AND row_count < {share} * list_sort(earlier)[2] AS incomplete
FROM compared
