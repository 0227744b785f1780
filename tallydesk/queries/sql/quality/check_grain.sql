SELECT model, array_to_string(parts, '|') AS grain_key, count(*) AS n_records
FROM (
    SELECT 'ticket_mix' AS model, [severity, priority, CAST(is_resolved AS TEXT)] AS parts
    FROM ${ticket_mix}
    UNION ALL
    SELECT 'agent_throughput', [CAST(agent_id AS TEXT), CAST(week_start AS TEXT)]
    FROM ${agent_throughput}
    UNION ALL
    SELECT 'resolution_time', [issue_type, request_category]
    FROM ${resolution_time}
    UNION ALL
    SELECT 'sla_compliance', [CAST(month_start AS TEXT), issue_type, request_category, severity_tier]
    FROM ${sla_compliance}
    UNION ALL
    SELECT 'first_week_resolution', [CAST(month_start AS TEXT), request_category, severity_tier]
    FROM ${first_week_resolution}
)
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING n_records > 1
