SELECT m.month_start, m.issue_type, m.request_category, severity, severity_sort, tickets_within_sla, staged_resolved
FROM ${sla_compliance} AS m
JOIN (
    SELECT month_start, issue_type, request_category, severity_level, count(resolution_days) AS staged_resolved
    FROM ${ticket_periods}
    GROUP BY ALL
) AS s
    ON m.month_start IS NOT DISTINCT FROM s.month_start
    AND m.issue_type IS NOT DISTINCT FROM s.issue_type
    AND m.request_category IS NOT DISTINCT FROM s.request_category
    AND m.severity_sort IS NOT DISTINCT FROM s.severity_level
WHERE tickets_within_sla > staged_resolved
