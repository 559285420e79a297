-- Tenant-level daily summary of the scorecard rows.
WITH sc AS ({scorecard})
SELECT call_center, log_date, COUNT(*)::BIGINT AS agents,
       SUM(total_calls)::BIGINT AS total_calls, SUM(human_answered_calls)::BIGINT AS human_answered_calls,
       SUM(drop_calls)::BIGINT AS drop_calls, SUM(booked_calls)::BIGINT AS booked_calls,
       SUM(answering_machine_calls)::BIGINT AS answering_machine_calls, SUM(adc_calls)::BIGINT AS adc_calls,
       SUM(round(total_dialer_time * 10000)::BIGINT)::DOUBLE / 10000 AS dialer_hours,
       ((2 * SUM(round(average_wait_sec * 10000)::BIGINT) + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 10000 AS average_wait_sec
FROM sc GROUP BY ALL
