-- Tenant names on two or more active registry rows.
SELECT COALESCE(pr, '') AS call_center, COUNT(*)::BIGINT AS rows_listed,
       list_sort(list_distinct(list(server_ip))) AS server_ips
FROM registry
WHERE COALESCE(server_ip, '') <> '' AND COALESCE(activate_report, '') NOT IN ('', 'N')
GROUP BY ALL
HAVING COUNT(*) >= 2
