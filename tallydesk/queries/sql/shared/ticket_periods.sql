SELECT
    *,
    CAST(date_trunc('month', ticket_date) AS DATE) AS month_start,
    ticket_date - CAST(isodow(ticket_date) - 1 AS INTEGER) AS opening_week,
    ticket_date + resolution_days AS closure_date,
    closure_date - CAST(isodow(closure_date) - 1 AS INTEGER) AS closure_week
FROM ${clean_tickets}
