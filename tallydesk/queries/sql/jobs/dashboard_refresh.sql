SELECT
    CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS total_tickets,
    CAST(coalesce(sum(ticket_count) FILTER (NOT is_resolved), 0) AS BIGINT) AS open_tickets,
    CAST(coalesce(sum(ticket_count) FILTER (severity_tier = 'Critical' AND priority_code = 'P1'), 0) AS BIGINT)
        AS urgent_p1_tickets,
    (SELECT max(total_resolved) FROM ${agent_ranking}) AS top_agent_resolved,
    (SELECT max(median_resolution_days) FROM ${resolution_time}) AS slowest_median_days,
    (SELECT sla_pct FROM ${sla_overall}) AS sla_pct,
    (SELECT first_week_pct FROM ${first_week_overall}) AS first_week_pct,
    (SELECT avg_csat FROM ${csat_overall}) AS avg_csat,
    (SELECT promoter_pct FROM ${csat_overall}) AS promoter_pct
FROM ${ticket_mix}
