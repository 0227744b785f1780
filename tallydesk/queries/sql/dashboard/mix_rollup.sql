SELECT
    dimension,
    label,
    CAST(sum(counted) AS BIGINT) AS ticket_count,
    100 * sum(counted) / sum(sum(counted)) OVER (PARTITION BY dimension) AS pct_of_total
FROM (
    SELECT
        unnest(['severity', 'priority', 'status']) AS dimension,
        unnest([severity, priority, if(is_resolved, 'resolved', 'open')]) AS label,
        ticket_count AS counted
    FROM ${ticket_mix}
)
GROUP BY dimension, label
