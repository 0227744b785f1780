WITH spellings AS (
    SELECT
        *,
        ['Unassiged', 'Low', 'Mid', 'High'] AS priorities,
        ['Unclasified', 'Minor', 'Normal', 'Mayor', 'Urgent'] AS severities,
        -- This distance counts bytes, so every other code point becomes one byte that no accepted value has.
        lower(regexp_replace(trim(issue_type, ' '), '[^\x00-\x7F]', '?', 'g')) AS typed_type,
        lower(regexp_replace(trim(request_category, ' '), '[^\x00-\x7F]', '?', 'g')) AS typed_category
    FROM ${clean_tickets}
),
candidates AS (
    SELECT
        *,
        [value FOR value IN ['IT Request', 'IT Error'] IF levenshtein(lower(value), typed_type) <= 2] AS types,
        [
            value FOR value IN ['System', 'Hardware', 'Login Access', 'Software']
            IF levenshtein(lower(value), typed_category) <= 2
        ] AS categories,
        if(priority_level <= 3, priority_level, list_position(priorities, priority_label) - 1) AS priority,
        if(severity_level <= 4, severity_level, list_position(severities, severity_label) - 1) AS severity
    FROM spellings
),
repaired AS (
    SELECT
        ticket_id, agent_id, employee_id, ticket_date,
        if(len(types) = 1, types[1], issue_type) AS issue_type,
        if(len(categories) = 1, categories[1], request_category) AS request_category,
        priority AS priority_level,
        priorities[priority + 1] AS priority_label,
        severity AS severity_level,
        severities[severity + 1] AS severity_label,
        satisfaction_rate, resolution_days, source_load_timestamp
    FROM candidates
)
SELECT *, if(ticket_id IS NULL, 1, count(*) OVER (PARTITION BY ticket_id, employee_id, ticket_date)) AS source_rows
FROM repaired
QUALIFY ticket_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY ticket_id, employee_id, ticket_date
    ORDER BY
        source_load_timestamp DESC, agent_id DESC, issue_type DESC, request_category DESC, priority_level DESC,
        severity_level DESC, satisfaction_rate DESC, resolution_days DESC
)
