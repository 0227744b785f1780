SELECT
    chart, status, severity_tier, priority_code, agent_id, agent_name, week_start,
    ticket_count, pct_of_total, rank, avg_per_week
FROM (
    SELECT
        'heatmap' AS chart,
        *,
        100 * CAST(ticket_count AS DOUBLE) / (
            SELECT sum(mix.ticket_count)
            FROM ${ticket_mix} AS mix
            WHERE status IN ('all', if(mix.is_resolved, 'resolved', 'open'))
        ) AS pct_of_total
    FROM (
        SELECT
            status,
            severity_tier,
            unnest(['P1', 'P2', 'P3', 'P4']) AS priority_code,
            unnest([p1, p2, p3, p4]) AS ticket_count
        FROM ${mix_heatmap}
    )
    UNION ALL BY NAME
    SELECT
        'agent_weeks' AS chart, weeks.agent_id, weeks.agent_name, week_start, rank, avg_per_week,
        CAST(sum(tickets_resolved) AS BIGINT) AS ticket_count
    FROM ${agent_throughput} AS weeks
    JOIN ${agent_ranking} AS ranking
        ON weeks.agent_id IS NOT DISTINCT FROM ranking.agent_id
        AND weeks.agent_name IS NOT DISTINCT FROM ranking.agent_name
    GROUP BY ALL
)
