WITH queued AS (
    SELECT * FROM ${ticket_periods}
    WHERE agent_id IS NOT NULL AND ticket_date IS NOT NULL AND coalesce(resolution_days >= 0, true)
), lengths AS (
    SELECT
        resolution_days,
        (
            SELECT count(*) FROM queued AS held
            WHERE held.agent_id = t.agent_id
                AND held.ticket_date < t.ticket_date
                AND coalesce(held.closure_date >= t.ticket_date, true)
        ) AS queue
    FROM queued AS t
    WHERE resolution_days IS NOT NULL
)
SELECT
    CAST(if(queue = 0, 0, pow(2, floor(log2(greatest(queue, 1))))) AS BIGINT) AS queue_from,
    count(*) AS resolved_ticket_count,
    count(*) FILTER (resolution_days <= 3) AS tickets_within_sla,
    100 * tickets_within_sla / resolved_ticket_count AS sla_pct
FROM lengths
GROUP BY queue_from
