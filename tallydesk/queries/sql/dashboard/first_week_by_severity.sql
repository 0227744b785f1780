SELECT month_start, severity_tier, 100 * count(*) FILTER (resolution_days <= 7) / count(*) AS first_week_pct
FROM ${tickets_by_severity_label}
WHERE resolution_days IS NOT NULL
GROUP BY ALL
