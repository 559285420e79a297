-- Host and report link of each active registry row.
WITH a AS (
    SELECT COALESCE(pr, '') AS call_center,
           NULLIF(regexp_extract(COALESCE(dialer_url, ''), 'https?://([\p{L}\p{N}_.-]*)', 1), '') AS host
    FROM registry
    WHERE COALESCE(server_ip, '') <> '' AND COALESCE(activate_report, '') NOT IN ('', 'N')
)
SELECT call_center, host, 'https://' || host || '/{path}?{first_arg}{more}' AS url FROM a
