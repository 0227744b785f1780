WITH current_tickets AS ${sync_tickets}, current_agents AS ${sync_agents}
SELECT * FROM (WITH tickets AS (FROM current_tickets), agents AS (FROM current_agents) FROM ${agent_throughput})
