SELECT
    change_id,
    _synced_at,
    _deleted,
    id_ticket AS ticket_id,
    agent_id,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date NOT LIKE '%/0000'
        THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS ticket_date,
    try_cast(regexp_extract(string_split(severity, ' - ')[1], '^ *([0-9]) *$', 1) AS INTEGER) AS severity_level,
    coalesce(resolution_time_days_ BETWEEN -9999 AND 9999, false) AS is_resolved
FROM ticket_syncs
