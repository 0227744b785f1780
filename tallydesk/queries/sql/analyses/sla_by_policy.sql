SELECT
    policy,
    month_start,
    severity_level,
    coalesce(listed.target_days, 3) AS target_days,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= coalesce(listed.target_days, 3)) AS tickets_within_sla,
    100 * tickets_within_sla / resolved_ticket_count AS sla_pct
FROM (SELECT *, unnest((SELECT list(DISTINCT policy) FROM sla_targets)) AS policy FROM ${ticket_periods})
LEFT JOIN sla_targets AS listed USING (policy, severity_level)
WHERE resolution_days IS NOT NULL
GROUP BY policy, month_start, severity_level, listed.target_days
