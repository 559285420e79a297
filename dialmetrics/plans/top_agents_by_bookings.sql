-- Per tenant, the {k} scorecard rows with most bookings.
WITH sc AS ({scorecard}), ranked AS (
    SELECT call_center,
           (row_number() OVER (PARTITION BY call_center ORDER BY booked_calls DESC, total_calls DESC,
                               agent_id ASC NULLS LAST, full_name ASC NULLS LAST))::INT AS rank,
           agent_id, full_name, booked_calls, total_calls
    FROM sc
)
SELECT * FROM ranked WHERE rank <= {k}
