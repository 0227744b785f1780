SELECT
    count(satisfaction_rate) AS responses,
    avg(satisfaction_rate) AS avg_csat,
    100 * count(*) FILTER (satisfaction_rate >= 4) / nullif(responses, 0) AS promoter_pct
FROM ${clean_tickets}
