SELECT
    count(resolution_days) AS total_resolved,
    count(*) FILTER (resolution_days <= 7) AS resolved_within_7_days,
    100 * resolved_within_7_days / nullif(total_resolved, 0) AS first_week_pct
FROM ${tickets_by_severity_label}
