SELECT ticket_id, agent_id
FROM ${clean_tickets} ANTI JOIN agents USING (agent_id)
WHERE agent_id IS NOT NULL
