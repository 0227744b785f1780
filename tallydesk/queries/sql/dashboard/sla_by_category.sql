SELECT
    month_start,
    request_category,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= 3) AS tickets_within_sla,
    100 * tickets_within_sla / resolved_ticket_count AS sla_pct
FROM ${tickets_by_severity_label}
WHERE resolution_days IS NOT NULL
GROUP BY month_start, request_category
