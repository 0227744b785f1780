SELECT
    export_id,
    try_cast(cells[1] AS BIGINT) AS agent_id,
    cells[2] AS email,
    try_cast(cells[3] AS INTEGER) AS year_of_birth,
    try_cast(cells[4] AS INTEGER) AS month_of_birth,
    try_cast(cells[5] AS INTEGER) AS day_of_birth,
    exported_at AS _synced_at
FROM ${export_cells}
WHERE sheet = 'agents' AND lands
