SELECT agent_id FROM ${agent_faults} WHERE bad_birth_date
