SELECT
    request_category,
    count(satisfaction_rate) AS responses,
    CAST(sum(satisfaction_rate) AS BIGINT) AS csat_points_sum,
    sign(csat_points_sum) * ((200 * abs(csat_points_sum) + responses) // (2 * responses)) / 100 AS avg_csat,
    count(*) FILTER (satisfaction_rate >= 4) AS promoters,
    count(*) FILTER (satisfaction_rate <= 2) AS detractors
FROM ${clean_tickets}
GROUP BY request_category
HAVING responses > 0
