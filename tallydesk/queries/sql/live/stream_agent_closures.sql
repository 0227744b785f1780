SELECT agent_id, agent_name, closure_week AS week_start, count(DISTINCT ticket_id) AS tickets_resolved
FROM ${ticket_periods}
JOIN ${agent_names} USING (agent_id)
WHERE ticket_id IS NOT NULL AND closure_week IS NOT NULL
GROUP BY ALL
