SELECT
    issue_type,
    request_category,
    count(resolution_days) AS tickets_resolved,
    quantile_cont(resolution_days, 0.5) AS median_resolution_days,
    round(quantile_cont(resolution_days, 0.75), 2) AS p75_resolution_days,
    round(quantile_cont(resolution_days, 0.95), 2) AS p95_resolution_days
FROM ${clean_tickets}
GROUP BY ALL
HAVING tickets_resolved > 0
