WITH selected AS (SELECT severity, priority, ticket_count FROM ${ticket_mix} WHERE is_resolved)
SELECT *, 100 * ticket_count / (SELECT sum(ticket_count) FROM selected) AS pct_of_total
FROM selected
