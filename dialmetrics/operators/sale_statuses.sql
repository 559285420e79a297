-- Codes that are a sale in the system statuses or any campaign's statuses.
SELECT call_center, status FROM system_statuses WHERE sale = 'Y'
UNION
SELECT call_center, status FROM campaign_statuses WHERE sale = 'Y'
