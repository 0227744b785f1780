SELECT
    export_id,
    cells[1] AS id_ticket,
    try_cast(cells[2] AS BIGINT) AS agent_id,
    try_cast(cells[3] AS BIGINT) AS employee_id,
    cells[4] AS date,
    cells[5] AS issue_type,
    cells[6] AS request_category,
    cells[7] AS priority,
    cells[8] AS severity,
    try_cast(cells[9] AS INTEGER) AS satisfaction_rate,
    try_cast(cells[10] AS INTEGER) AS resolution_time_days_,
    exported_at AS _synced_at
FROM ${export_cells}
WHERE sheet = 'tickets' AND lands
