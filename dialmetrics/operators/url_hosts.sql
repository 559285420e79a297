-- Host after the first http:// or https:// of each registry row's dialer link.
SELECT pr, dialer_url, NULLIF(regexp_extract(dialer_url, 'https?://([\p{L}\p{N}_.-]*)', 1), '') AS host
FROM registry
