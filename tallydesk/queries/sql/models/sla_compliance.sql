SELECT
    month_start, issue_type, request_category, severity, severity_tier, severity_sort,
    3 AS sla_target_days,
    count(resolution_days) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= 3) AS tickets_within_sla,
    count(*) FILTER (resolution_days > 3) AS tickets_breached_sla
FROM ${tickets_by_severity_label}
GROUP BY ALL
HAVING resolved_ticket_count > 0
