-- Activity of active tenants, matched on the exact name.
SELECT call_center, agent_log_id, "user" AS agent_id, server_ip, event_time, lead_id, campaign_id,
       pause_sec, wait_sec, talk_sec, dispo_sec, dead_sec, status, sub_status, user_group
FROM agent_log
WHERE call_center IN (
    SELECT COALESCE(pr, '') FROM registry
    WHERE COALESCE(server_ip, '') <> '' AND COALESCE(activate_report, '') NOT IN ('', 'N'))
