WITH requests AS (
    SELECT * FROM ${ticket_periods}
    WHERE employee_id IS NOT NULL AND request_category IS NOT NULL AND ticket_date IS NOT NULL
)
SELECT
    request_category,
    satisfaction_rate,
    count(*) AS closed_tickets,
    count(*) FILTER (returned) AS came_back,
    100 * came_back / closed_tickets AS came_back_pct
FROM (
    SELECT
        *,
        EXISTS (
            FROM requests AS later
            WHERE later.employee_id = closed.employee_id
                AND later.request_category = closed.request_category
                AND later.ticket_date - closed.closure_date BETWEEN 1 AND 7
        ) AS returned
    FROM requests AS closed
    WHERE resolution_days >= 0
)
GROUP BY request_category, satisfaction_rate
