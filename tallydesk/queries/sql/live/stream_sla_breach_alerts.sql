SELECT
    ticket_id,
    agent_id,
    severity_level,
    ticket_date + 3 AS due_date,
    CAST(today - due_date AS INTEGER) AS days_overdue
FROM (
    SELECT *, CAST(max(_synced_at) OVER () AS DATE) AS today
    FROM ${staged_ticket_changes}
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _synced_at DESC, change_id DESC) = 1
)
WHERE ticket_id IS NOT NULL AND NOT _deleted AND NOT is_resolved AND due_date < today
