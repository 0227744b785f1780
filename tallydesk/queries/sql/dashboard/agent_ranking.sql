SELECT *, CAST(rank() OVER (ORDER BY total_resolved DESC) AS INTEGER) AS rank
FROM (
    SELECT
        agent_id,
        agent_name,
        CAST(sum(tickets_resolved) AS BIGINT) AS total_resolved,
        avg(tickets_resolved) AS avg_per_week
    FROM ${agent_throughput}
    GROUP BY ALL
)
