-- Codes whose sale or human-answered flag disagrees between the rows that define them.
WITH r AS (
    SELECT call_center, status, human_answered, sale, TRUE AS system_row FROM system_statuses
    UNION ALL
    SELECT call_center, status, human_answered, sale, FALSE AS system_row FROM campaign_statuses
), c AS (
    SELECT call_center, status,
           COUNT(*) FILTER (WHERE sale = 'Y')::BIGINT AS sale_set,
           COUNT(*) FILTER (WHERE sale IS DISTINCT FROM 'Y')::BIGINT AS sale_unset,
           COUNT(*) FILTER (WHERE human_answered = 'Y')::BIGINT AS human_answered_set,
           COUNT(*) FILTER (WHERE human_answered IS DISTINCT FROM 'Y')::BIGINT AS human_answered_unset,
           COUNT(*) FILTER (WHERE system_row)::BIGINT AS system_rows,
           COUNT(*) FILTER (WHERE NOT system_row)::BIGINT AS campaign_rows
    FROM r GROUP BY ALL
)
SELECT * FROM c
WHERE (sale_set > 0 AND sale_unset > 0) OR (human_answered_set > 0 AND human_answered_unset > 0)
