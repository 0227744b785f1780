SELECT
    severity, severity_tier, severity_sort,
    priority, priority_code, priority_tier, priority_sort,
    resolution_days IS NOT NULL AS is_resolved,
    count(*) AS ticket_count
FROM ${tickets_by_severity_label}
LEFT JOIN ${priority_dimension} AS d (priority_sort, raw_label, priority, priority_code, priority_tier)
    ON priority_sort = priority_level
GROUP BY ALL
