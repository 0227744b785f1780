WITH flagged AS (SELECT *, if(0 IN (priority_level, severity_level), 1, 0) AS flag FROM ${clean_tickets})
SELECT
    factor,
    factor_value,
    count(*) AS ticket_count,
    count(*) FILTER (flag = 1) AS untriaged,
    avg(flag) / nullif((SELECT avg(flag) FROM flagged), 0) AS lift
FROM (
    SELECT
        flag,
        unnest(['employee_id', 'agent_id', 'issue_type', 'request_category', 'weekday']) AS factor,
        unnest([
            CAST(employee_id AS TEXT), CAST(agent_id AS TEXT), issue_type, request_category,
            CAST(isodow(ticket_date) AS TEXT)
        ]) AS factor_value
    FROM flagged
)
WHERE factor_value IS NOT NULL
GROUP BY factor, factor_value
HAVING ticket_count >= 30
