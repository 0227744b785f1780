SELECT agent_id, email FROM ${agent_faults} WHERE bad_email
