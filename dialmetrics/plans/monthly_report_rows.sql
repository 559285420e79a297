-- Scorecard rows of a month with their sheet label and book title.
WITH sc AS ({scorecard})
SELECT *, strftime(log_date, '%d-%b-%Y') AS sheet, '{title} ' || strftime(log_date, '%b-%Y') AS book FROM sc
