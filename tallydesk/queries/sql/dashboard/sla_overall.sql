SELECT
    count(resolution_days) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= 3) AS tickets_within_sla,
    count(*) FILTER (resolution_days > 3) AS tickets_breached_sla,
    100 * tickets_within_sla / nullif(resolved_ticket_count, 0) AS sla_pct
FROM ${tickets_by_severity_label}
