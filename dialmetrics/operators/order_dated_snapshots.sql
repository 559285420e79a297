-- Dated tabs of each book, newest first; titles that are not a real D-Mon-YYYY date are left out.
WITH parsed AS (
    SELECT book, title, position,
           CASE WHEN regexp_full_match(title, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN
               try(make_date(split_part(title, '-', 3)::INT,
                             list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                           lower(split_part(title, '-', 2)))::INT,
                             split_part(title, '-', 1)::INT)) END AS sheet_date
    FROM report_sheets
)
SELECT book, title, sheet_date,
       (row_number() OVER (PARTITION BY book ORDER BY sheet_date DESC, position ASC))::INT AS rank
FROM parsed WHERE sheet_date IS NOT NULL
