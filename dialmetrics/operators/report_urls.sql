-- A report link per registry row with a host.
WITH h AS (
    SELECT pr, NULLIF(regexp_extract(dialer_url, 'https?://([\p{L}\p{N}_.-]*)', 1), '') AS host FROM registry
)
SELECT pr, host, 'https://' || host || '/{path}?{first_arg}{more}' AS url FROM h WHERE host IS NOT NULL
