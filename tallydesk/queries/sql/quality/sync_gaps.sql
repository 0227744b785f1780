SELECT
    source,
    lag(_synced_at) OVER (PARTITION BY source ORDER BY _synced_at) AS previous_load,
    _synced_at AS next_load,
    (epoch_us(next_load) - epoch_us(previous_load)) // 1000000 AS gap_seconds,
    if(gap_seconds > 72 * 3600, 'error', 'warn') AS status
FROM (
    SELECT 'tickets' AS source, _synced_at FROM tickets
    UNION SELECT 'tickets', _synced_at FROM ticket_syncs
    UNION SELECT 'agents', _synced_at FROM agents
    UNION SELECT 'agents', _synced_at FROM agent_syncs
)
QUALIFY gap_seconds > 24 * 3600
