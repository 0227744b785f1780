SELECT
    CAST(_synced_at AS DATE) AS load_date,
    count(*) AS deliveries,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (_deleted) AS deletions,
    count(DISTINCT change_id) FILTER (ticket_id IS NULL) AS null_ids,
    count(DISTINCT change_id) FILTER (ticket_date IS NULL) AS undated,
    count(DISTINCT change_id) FILTER (c.agent_id IS NOT NULL AND known.agent_id IS NULL) AS unknown_agents
FROM ${staged_ticket_changes} AS c
LEFT JOIN ${agent_names} AS known ON known.agent_id = c.agent_id
GROUP BY ALL
