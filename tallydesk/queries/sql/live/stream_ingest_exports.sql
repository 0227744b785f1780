SELECT export_id, sheet, count(*) FILTER (lands) AS lines_landed, count(*) FILTER (NOT lands) AS lines_rejected
FROM sheet_exports
LEFT JOIN ${export_cells} USING (export_id, sheet)
WHERE sheet IN ('tickets', 'agents')
GROUP BY ALL
