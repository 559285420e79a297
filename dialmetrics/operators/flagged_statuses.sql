-- System status codes per tenant whose {flag} flag is exactly 'Y'.
SELECT DISTINCT call_center, status FROM system_statuses WHERE {flag} = 'Y'
