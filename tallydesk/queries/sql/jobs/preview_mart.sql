SELECT * FROM ${agent_throughput}
ORDER BY agent_id NULLS LAST, week_start NULLS LAST, agent_name NULLS LAST
LIMIT 5
