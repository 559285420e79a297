-- Calls, drops and bookings per tenant, day and campaign, over all days.
WITH calls AS (
    SELECT call_center, CAST(call_date AS DATE) AS log_date, campaign_id,
           COUNT(*)::BIGINT AS calls,
           COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = c.call_center
                                          AND s.status = c.status AND s.human_answered = 'Y'))::BIGINT AS human_answered_calls,
           COUNT(*) FILTER (WHERE status = 'DROP')::BIGINT AS drop_calls
    FROM call_log c WHERE call_date IS NOT NULL GROUP BY ALL
), act AS (
    SELECT call_center, CAST(event_time AS DATE) AS log_date, campaign_id,
           COUNT(*)::BIGINT AS activity_rows,
           COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM system_statuses s WHERE s.call_center = a.call_center
                                          AND s.status = a.status AND s.sale = 'Y')
                               OR EXISTS (SELECT 1 FROM campaign_statuses s WHERE s.call_center = a.call_center
                                          AND s.status = a.status AND s.sale = 'Y'))::BIGINT AS booked_calls,
           COUNT(*) FILTER (WHERE status = 'A')::BIGINT AS answering_machine_calls
    FROM agent_log a WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(c.call_center, a.call_center) AS call_center, COALESCE(c.log_date, a.log_date) AS log_date,
       COALESCE(c.campaign_id, a.campaign_id) AS campaign_id,
       COALESCE(c.calls, 0) AS calls, COALESCE(c.human_answered_calls, 0) AS human_answered_calls,
       COALESCE(c.drop_calls, 0) AS drop_calls, COALESCE(a.activity_rows, 0) AS activity_rows,
       COALESCE(a.booked_calls, 0) AS booked_calls, COALESCE(a.answering_machine_calls, 0) AS answering_machine_calls
FROM calls c FULL JOIN act a
  ON c.call_center = a.call_center AND c.log_date = a.log_date AND c.campaign_id IS NOT DISTINCT FROM a.campaign_id
