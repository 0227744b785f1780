SELECT agent_id, min(full_name) AS agent_name
FROM ${clean_agents}
WHERE agent_id IS NOT NULL
GROUP BY agent_id
