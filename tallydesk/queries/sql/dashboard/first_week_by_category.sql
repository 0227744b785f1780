SELECT
    month_start,
    request_category,
    count(*) AS total_resolved,
    count(*) FILTER (resolution_days <= 7) AS resolved_within_7_days,
    100 * resolved_within_7_days / total_resolved AS first_week_pct
FROM ${tickets_by_severity_label}
WHERE resolution_days IS NOT NULL
GROUP BY month_start, request_category
