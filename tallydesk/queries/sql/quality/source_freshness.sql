SELECT
    *,
    (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(newest_load)) // 1000000 AS age_seconds,
    CASE WHEN age_seconds <= 24 * 3600 THEN 'pass' WHEN age_seconds <= 72 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'tickets' AS source, max(_synced_at) AS newest_load FROM tickets
    UNION ALL
    SELECT 'agents', max(_synced_at) FROM agents
)
