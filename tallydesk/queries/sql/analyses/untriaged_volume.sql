SELECT
    month_start,
    request_category,
    count(*) AS ticket_count,
    count(*) FILTER (priority_level = 0) AS unassigned_priority,
    count(*) FILTER (severity_level = 0) AS unclassified_severity,
    count(*) FILTER (0 IN (priority_level, severity_level)) AS untriaged,
    100 * untriaged / ticket_count AS untriaged_pct
FROM ${ticket_periods}
GROUP BY month_start, request_category
