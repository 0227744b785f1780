SELECT
    week_start,
    len(loads) AS active_agents,
    CAST(list_sum(loads) AS BIGINT) AS tickets_resolved,
    list_max(loads) AS max_per_agent,
    list_sum([list_sum([abs(one - other) FOR other IN loads]) FOR one IN loads])
        / (2 * active_agents * tickets_resolved) AS gini
FROM (
    SELECT week_start, list(closures) AS loads
    FROM (
        SELECT closure_week AS week_start, agent_id, count(*) AS closures
        FROM ${ticket_periods} SEMI JOIN agents USING (agent_id)
        WHERE closure_week IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY week_start
)
