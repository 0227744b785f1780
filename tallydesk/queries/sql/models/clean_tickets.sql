SELECT
    id_ticket AS ticket_id,
    agent_id,
    employee_id,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date NOT LIKE '%/0000'
        THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS ticket_date,
    issue_type,
    request_category,
    CAST(if(regexp_full_match(p[1], '[0-9]'), p[1], NULL) AS INTEGER) AS priority_level,
    if(priority IS NULL, NULL, coalesce(p[2], '')) AS priority_label,
    CAST(if(regexp_full_match(s[1], '[0-9]'), s[1], NULL) AS INTEGER) AS severity_level,
    if(severity IS NULL, NULL, coalesce(s[2], '')) AS severity_label,
    if(satisfaction_rate BETWEEN -9 AND 9, satisfaction_rate, NULL) AS satisfaction_rate,
    if(resolution_time_days_ BETWEEN -9999 AND 9999, resolution_time_days_, NULL) AS resolution_days,
    _synced_at AS source_load_timestamp
FROM (
    SELECT
        *,
        [trim(piece, ' ') FOR piece IN string_split(priority, ' - ')] AS p,
        [trim(piece, ' ') FOR piece IN string_split(severity, ' - ')] AS s
    FROM tickets
)
