WITH ids AS ${agent_identity_clusters}, current_tickets AS ${sync_tickets}, latest_rows AS (
    SELECT seen.* REPLACE (person_id AS agent_id)
    FROM (FROM agents UNION ALL BY NAME FROM agent_syncs) AS seen
    JOIN ids USING (agent_id)
    WHERE contains(email, '@')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY person_id ORDER BY change_id IS NULL, _synced_at DESC, change_id DESC, email DESC
    )
)
SELECT
    person_id,
    id_count,
    min(full_name) AS agent_name,
    count(t.agent_id) AS ticket_count,
    count(t.agent_id) - count(resolution_days) AS open_tickets,
    quantile_cont(resolution_days, 0.5) AS median_resolution_days,
    100 * avg(CAST(resolution_days <= 3 AS INTEGER)) AS sla_pct,
    100 * avg(CAST(resolution_days <= 7 AS INTEGER)) AS first_week_pct,
    avg(satisfaction_rate) AS avg_csat
FROM ids
LEFT JOIN (WITH agents AS (FROM latest_rows) FROM ${clean_agents}) AS names ON names.agent_id = person_id
LEFT JOIN (WITH tickets AS (FROM current_tickets) FROM ${clean_tickets}) AS t ON t.agent_id = ids.agent_id
GROUP BY person_id, id_count
