-- Share of dropped among answered calls per campaign over {days} days, against the limit {limit}.
WITH calls AS (
    SELECT c.call_center, c.campaign_id, CAST(c.call_date AS DATE) AS log_date,
           coalesce(c.status = 'DROP', false) AS dropped,
           EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center
                   AND s.status = c.status AND s.human_answered = 'Y') AS human
    FROM call_log c WHERE c.call_date IS NOT NULL
), days AS (SELECT DISTINCT call_center, campaign_id, log_date FROM calls),
summed AS (
    SELECT d.call_center, d.campaign_id, d.log_date, count(*) FILTER (dropped)::BIGINT AS drop_calls,
           count(*) FILTER (human)::BIGINT AS human_answered_calls
    FROM days d JOIN calls c ON c.call_center = d.call_center AND c.campaign_id IS NOT DISTINCT FROM d.campaign_id
         AND c.log_date > d.log_date - {days} AND c.log_date <= d.log_date
    GROUP BY ALL
)
SELECT *, drop_calls::DOUBLE / nullif(drop_calls + human_answered_calls, 0) AS drop_rate,
       coalesce(drop_rate > {limit}::DOUBLE, false) AS over_limit
FROM summed
