SELECT
    agent_id,
    severity_level,
    count(*) AS open_tickets,
    count(*) FILTER (age <= 3) AS within_sla,
    count(*) FILTER (age BETWEEN 4 AND 7) AS days_4_to_7,
    count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_to_30,
    count(*) FILTER (age > 30) AS over_30_days,
    count(*) - count(age) AS undated,
    CAST(max(age) AS INTEGER) AS oldest_age_days
FROM (SELECT *, DATE '2026-01-01' - ticket_date AS age FROM ${clean_tickets} WHERE resolution_days IS NULL)
GROUP BY ALL
