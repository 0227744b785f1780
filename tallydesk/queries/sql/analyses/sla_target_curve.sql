SELECT
    request_category,
    severity_level,
    target_days,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= target_days) AS tickets_within_sla,
    100 * tickets_within_sla / resolved_ticket_count AS sla_pct
FROM (SELECT *, CAST(unnest(generate_series(0, 30)) AS INTEGER) AS target_days FROM ${clean_tickets})
WHERE resolution_days IS NOT NULL
GROUP BY request_category, severity_level, target_days
