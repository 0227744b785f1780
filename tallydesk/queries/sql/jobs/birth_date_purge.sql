WITH stored AS (
    SELECT 'agents' AS stored_in, CAST(NULL AS BIGINT) AS change_id, * FROM ${sync_agents}
    UNION ALL BY NAME
    SELECT DISTINCT ON (change_id) 'quarantine' AS stored_in, * FROM agent_syncs WHERE agent_id IS NULL
),
names AS (SELECT DISTINCT email, full_name FROM (WITH agents AS (FROM stored) FROM ${clean_agents}))
SELECT stored_in, change_id, agent_id, email, full_name, _synced_at
FROM stored LEFT JOIN names USING (email)
