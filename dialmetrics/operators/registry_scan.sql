-- Used registry columns with NULL cells as ''.
SELECT COALESCE(pr, '') AS call_center, COALESCE(server_ip, '') AS server_ip,
       COALESCE(activate_report, '') AS activate_report, COALESCE(dialer_url, '') AS dialer_url,
       COALESCE(live_date, '') AS live_date
FROM registry
