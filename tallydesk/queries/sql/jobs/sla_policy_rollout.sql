WITH current_tickets AS ${sync_tickets}
SELECT
    month_start, issue_type, request_category, severity, severity_tier, severity_sort,
    coalesce(target_days, 3) AS sla_target_days,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= coalesce(target_days, 3)) AS tickets_within_sla,
    count(*) FILTER (resolution_days > coalesce(target_days, 3)) AS tickets_breached_sla
FROM (WITH tickets AS (FROM current_tickets) FROM ${tickets_by_severity_label}) AS labelled
LEFT JOIN sla_targets ON policy = 'tiered' AND sla_targets.severity_level = severity_sort
WHERE resolution_days IS NOT NULL
GROUP BY ALL
