SELECT
    a.agent_id,
    a.agent_name,
    count(t.agent_id) AS ticket_count,
    count(t.agent_id) - count(resolution_days) AS open_tickets,
    quantile_cont(resolution_days, 0.5) AS median_resolution_days,
    100 * avg(CAST(resolution_days <= 3 AS INTEGER)) AS sla_pct,
    100 * avg(CAST(resolution_days <= 7 AS INTEGER)) AS first_week_pct,
    avg(satisfaction_rate) AS avg_csat
FROM ${agent_names} AS a
LEFT JOIN ${clean_tickets} AS t ON t.agent_id = a.agent_id
GROUP BY ALL
