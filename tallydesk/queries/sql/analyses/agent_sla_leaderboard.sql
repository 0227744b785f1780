SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY compliant_closures DESC) AS INTEGER) AS rank
FROM (
    SELECT
        CAST(date_trunc('month', ticket_date + resolution_days) AS DATE) AS month_start,
        agent_id,
        agent_name,
        count(*) AS compliant_closures
    FROM ${clean_tickets}
    JOIN ${agent_names} USING (agent_id)
    LEFT JOIN (SELECT * FROM sla_targets WHERE policy = 'tiered') USING (severity_level)
    WHERE ticket_date IS NOT NULL AND resolution_days <= coalesce(target_days, 3)
    GROUP BY ALL
)
QUALIFY rank <= 10
