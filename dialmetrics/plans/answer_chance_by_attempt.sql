WITH calls AS (
    SELECT DISTINCT * FROM call_log WHERE lead_id IS NOT NULL AND call_date IS NOT NULL
), numbered AS (
    SELECT c.call_center, c.lead_id, COALESCE(s.human_answered = 'Y', FALSE) AS answered,
           ROW_NUMBER() OVER (PARTITION BY c.call_center, c.lead_id
               ORDER BY call_date, uniqueid NULLS FIRST, c.status NULLS FIRST) AS attempt
    FROM calls c LEFT JOIN (
        SELECT DISTINCT call_center, status, human_answered FROM system_statuses WHERE human_answered = 'Y'
    ) s ON s.call_center = c.call_center AND s.status = c.status
), tried AS (
    SELECT *, COALESCE(MAX(answered) OVER (PARTITION BY call_center, lead_id ORDER BY attempt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS reached_before
    FROM numbered
), attempts AS (
    SELECT call_center, attempt::BIGINT AS attempt, COUNT(*)::BIGINT AS leads_tried,
           COUNT(*) FILTER (WHERE answered)::BIGINT AS leads_answered
    FROM tried WHERE NOT reached_before GROUP BY ALL
)
SELECT *, 1 - PRODUCT(1 - leads_answered / leads_tried) OVER (PARTITION BY call_center ORDER BY attempt) AS reached_share
FROM attempts
