SELECT
    month_start, request_category, severity, severity_tier, severity_sort,
    count(resolution_days) AS total_resolved,
    count(*) FILTER (resolution_days <= 7) AS resolved_within_7_days
FROM ${tickets_by_severity_label}
GROUP BY ALL
HAVING total_resolved > 0
