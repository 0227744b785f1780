SELECT
    status,
    layout.severity_tier,
    display_order,
    CAST(sum(if(priority_code = 'P1', ticket_count, 0)) AS BIGINT) AS p1,
    CAST(sum(if(priority_code = 'P2', ticket_count, 0)) AS BIGINT) AS p2,
    CAST(sum(if(priority_code = 'P3', ticket_count, 0)) AS BIGINT) AS p3,
    CAST(sum(if(priority_code = 'P4', ticket_count, 0)) AS BIGINT) AS p4
FROM (
    SELECT *, unnest(['all', 'open', 'resolved']) AS status
    FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4), ('Unknown', 5))
        AS tiers (severity_tier, display_order)
) AS layout
LEFT JOIN ${ticket_mix} AS mix
    ON mix.severity_tier = layout.severity_tier AND status IN ('all', if(is_resolved, 'resolved', 'open'))
GROUP BY ALL
