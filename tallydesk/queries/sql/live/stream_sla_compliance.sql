SELECT
    month_start, issue_type, request_category, severity_level,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= 3) AS tickets_within_sla,
    count(*) FILTER (resolution_days > 3) AS tickets_breached_sla,
    count(*) FILTER (resolution_days <= 7) AS resolved_within_7_days
FROM ${ticket_periods}
WHERE resolution_days IS NOT NULL
GROUP BY ALL
