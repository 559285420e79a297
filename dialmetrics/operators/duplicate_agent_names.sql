-- Logins with two or more account rows and their distinct names.
SELECT call_center, "user", COUNT(*)::BIGINT AS accounts, list_sort(list_distinct(list(full_name))) AS names
FROM dialer_users GROUP BY ALL HAVING COUNT(*) >= 2
