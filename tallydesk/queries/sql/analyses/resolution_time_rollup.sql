SELECT
    CAST(grouping(month_start, issue_type, request_category) AS INTEGER) AS rolled_up,
    month_start, issue_type, request_category,
    count(resolution_days) AS tickets_resolved,
    round(quantile_cont(resolution_days, 0.5), 2) AS median_resolution_days,
    round(quantile_cont(resolution_days, 0.75), 2) AS p75_resolution_days,
    round(quantile_cont(resolution_days, 0.95), 2) AS p95_resolution_days
FROM ${ticket_periods}
GROUP BY CUBE (month_start, issue_type, request_category)
HAVING tickets_resolved > 0
