SELECT * FROM agents
