SELECT model, stored_as, row_count, CAST(control AS BIGINT) AS control_total
FROM (
    SELECT 'clean_tickets', 'view', count(*), NULL FROM ${clean_tickets}
    UNION ALL SELECT 'clean_agents', 'view', count(*), NULL FROM ${clean_agents}
    UNION ALL SELECT 'week_calendar', 'view', count(*), NULL FROM ${week_calendar}
    UNION ALL SELECT 'severity_dimension', 'table', count(*), NULL FROM ${severity_dimension}
    UNION ALL SELECT 'priority_dimension', 'table', count(*), NULL FROM ${priority_dimension}
    UNION ALL SELECT 'ticket_mix', 'table', count(*), coalesce(sum(ticket_count), 0) FROM ${ticket_mix}
    UNION ALL SELECT 'agent_throughput', 'table', count(*), coalesce(sum(tickets_resolved), 0)
        FROM ${agent_throughput}
    UNION ALL SELECT 'resolution_time', 'table', count(*), coalesce(sum(tickets_resolved), 0)
        FROM ${resolution_time}
    UNION ALL SELECT 'sla_compliance', 'table', count(*), coalesce(sum(resolved_ticket_count), 0)
        FROM ${sla_compliance}
    UNION ALL SELECT 'csat_by_category', 'table', count(*), coalesce(sum(responses), 0) FROM ${csat_by_category}
    UNION ALL SELECT 'first_week_resolution', 'table', count(*), coalesce(sum(total_resolved), 0)
        FROM ${first_week_resolution}
) AS models (model, stored_as, row_count, control)
