SELECT column_name, bad_value, count(*) AS n_records
FROM (
    SELECT
        unnest(['satisfaction_rate', 'issue_type', 'request_category']) AS column_name,
        unnest([CAST(satisfaction_rate AS TEXT), issue_type, request_category]) AS bad_value,
        unnest([
            satisfaction_rate BETWEEN 1 AND 5,
            issue_type IN ('IT Request', 'IT Error'),
            request_category IN ('System', 'Hardware', 'Login Access', 'Software')
        ]) AS accepted
    FROM ${clean_tickets}
)
WHERE NOT accepted
GROUP BY ALL
