WITH durations AS (
    SELECT *, CAST(coalesce(resolution_days, DATE '2026-01-01' - ticket_date) AS INTEGER) AS duration_days
    FROM ${clean_tickets}
), steps AS (
    SELECT request_category, duration_days, count(*) AS resolved
    FROM durations
    WHERE resolution_days >= 0
    GROUP BY ALL
)
SELECT
    *,
    product(1 - resolved / at_risk) OVER (PARTITION BY request_category ORDER BY duration_days) AS still_open_share
FROM (
    SELECT s.request_category, s.duration_days, count(*) AS at_risk, s.resolved
    FROM steps AS s
    JOIN durations AS d
        ON d.request_category IS NOT DISTINCT FROM s.request_category AND d.duration_days >= s.duration_days
    GROUP BY ALL
)
