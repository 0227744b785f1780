SELECT * REPLACE (
    CASE WHEN isnan(correlation) THEN NULL WHEN abs(correlation) <= 1e-9 THEN 0 ELSE correlation END AS correlation
)
FROM (
    SELECT
        grouping(request_category) = 1 AS is_total,
        request_category,
        count(*) AS responses,
        avg(satisfaction_rate) FILTER (resolution_days <= 3) AS avg_csat_within,
        avg(satisfaction_rate) FILTER (resolution_days > 3) AS avg_csat_breached,
        corr(resolution_days, satisfaction_rate) AS correlation
    FROM ${clean_tickets}
    WHERE resolution_days >= 0 AND satisfaction_rate BETWEEN 1 AND 5
    GROUP BY ROLLUP (request_category)
    HAVING responses > 0
)
