-- Activity of {day} paired with every account row of its login.
SELECT a.call_center, a.agent_log_id, a."user" AS agent_id, a.server_ip, a.event_time, a.lead_id, a.campaign_id,
       a.pause_sec, a.wait_sec, a.talk_sec, a.dispo_sec, a.dead_sec, a.status, a.sub_status, a.user_group,
       u.full_name
FROM agent_log a JOIN dialer_users u ON a.call_center = u.call_center AND a."user" = u."user"
WHERE a.event_time >= TIMESTAMP '{day} 00:00:00' AND a.event_time < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
