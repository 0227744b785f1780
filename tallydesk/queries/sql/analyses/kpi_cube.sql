SELECT
    CAST(grouping(month_start, issue_type, request_category, severity_tier) AS INTEGER) AS rolled_up,
    month_start, issue_type, request_category, severity_tier,
    count(*) AS ticket_count,
    count(resolution_days) AS resolved,
    count(*) FILTER (resolution_days <= 3) AS within_sla,
    count(*) FILTER (resolution_days <= 7) AS within_7_days,
    count(satisfaction_rate) AS responses,
    CAST(coalesce(sum(satisfaction_rate), 0) AS BIGINT) AS csat_points_sum
FROM (
    SELECT *, ['Unknown', 'Low', 'Medium', 'High', 'Critical'][severity_level + 1] AS severity_tier
    FROM ${ticket_periods}
)
GROUP BY CUBE (month_start, issue_type, request_category, severity_tier)
HAVING ticket_count > 0
