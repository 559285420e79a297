-- Go-live text as a date when it is a whole, real year-month-day.
SELECT pr, live_date,
       CASE WHEN regexp_full_match(live_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try(make_date(split_part(live_date, '-', 1)::INT, split_part(live_date, '-', 2)::INT,
                               split_part(live_date, '-', 3)::INT)) END AS live_day
FROM registry
