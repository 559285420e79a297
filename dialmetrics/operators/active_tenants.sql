-- Registry rows with a server address and reporting not switched off (exact, NULL as '').
SELECT COALESCE(pr, '') AS call_center, COALESCE(server_ip, '') AS server_ip,
       COALESCE(activate_report, '') AS activate_report
FROM registry
WHERE COALESCE(server_ip, '') <> '' AND COALESCE(activate_report, '') NOT IN ('', 'N')
