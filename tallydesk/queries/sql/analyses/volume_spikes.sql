WITH days AS (
    SELECT
        ticket_date, issue_type, request_category,
        count(*) AS ticket_count,
        count(DISTINCT employee_id) AS requesters,
        count(resolution_days) AS resolved_ticket_count,
        count(*) FILTER (resolution_days <= 3) AS tickets_within_sla
    FROM ${clean_tickets}
    WHERE ticket_date < DATE '2026-01-01'
    GROUP BY ALL
)
SELECT
    day.ticket_date, day.issue_type, day.request_category, day.ticket_count,
    CAST(median(coalesce(earlier.ticket_count, 0)) AS BIGINT) AS usual_count,
    day.requesters, day.resolved_ticket_count, day.tickets_within_sla
FROM (SELECT *, ticket_date - unnest([7, 14, 21, 28, 35, 42, 49]) AS compared FROM days) AS day
LEFT JOIN days AS earlier
    ON earlier.ticket_date = day.compared
    AND earlier.issue_type IS NOT DISTINCT FROM day.issue_type
    AND earlier.request_category IS NOT DISTINCT FROM day.request_category
WHERE day.ticket_date >= (SELECT min(ticket_date) + 49 FROM days)
GROUP BY ALL
HAVING day.ticket_count >= 2 * usual_count + 6
