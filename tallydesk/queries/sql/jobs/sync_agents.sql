SELECT * FROM agents ANTI JOIN agent_syncs USING (agent_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, _deleted)
FROM agent_syncs
WHERE agent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY _synced_at DESC, change_id DESC) = 1 AND NOT _deleted
