SELECT agent_id, agent_name, week_start, coalesce(closures, 0) AS tickets_resolved
FROM (
    SELECT agent_id, full_name AS agent_name, unnest((SELECT list(week_start) FROM ${week_calendar})) AS week_start
    FROM ${clean_agents}
)
LEFT JOIN (
    SELECT agent_id, closure_week AS week_start, count(*) AS closures FROM ${ticket_periods} GROUP BY ALL
) USING (agent_id, week_start)
