-- Sheet label and book title of each day with activity.
SELECT log_date, strftime(log_date, '%d-%b-%Y') AS sheet, '{title} ' || strftime(log_date, '%b-%Y') AS book
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS log_date FROM agent_log WHERE event_time IS NOT NULL)
