WITH current_tickets AS ${sync_tickets}
SELECT severity_level, priority_level, resolution_days IS NOT NULL AS is_resolved, count(*) AS ticket_count
FROM (WITH tickets AS (FROM current_tickets) FROM ${clean_tickets})
GROUP BY ALL
