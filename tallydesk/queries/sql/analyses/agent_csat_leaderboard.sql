SELECT *, CAST(rank() OVER (PARTITION BY ticket_year ORDER BY avg_csat DESC) AS INTEGER) AS rank
FROM (
    SELECT
        CAST(year(ticket_date) AS INTEGER) AS ticket_year,
        agent_id,
        agent_name,
        count(*) AS responses,
        sum(satisfaction_rate) / count(*) AS avg_csat
    FROM ${clean_tickets}
    JOIN ${agent_names} USING (agent_id)
    WHERE ticket_date IS NOT NULL AND satisfaction_rate BETWEEN 1 AND 5
    GROUP BY ALL
    HAVING responses >= 20
)
QUALIFY rank <= 10
