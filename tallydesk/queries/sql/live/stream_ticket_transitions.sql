SELECT
    ticket_id,
    count(*) AS versions,
    count(*) FILTER (agent_before != agent_id) AS reassignments,
    count(*) FILTER (level_before >= 1 AND level_before < severity_level) AS escalations,
    count(*) FILTER (resolved_before AND NOT resolved_now) AS reopenings,
    last(resolved_now ORDER BY _synced_at, change_id) AS is_resolved
FROM (
    SELECT
        * RENAME (is_resolved AS resolved_now),
        lag(agent_id) OVER history AS agent_before,
        lag(severity_level) OVER history AS level_before,
        lag(is_resolved) OVER history AS resolved_before
    FROM (SELECT DISTINCT * FROM ${staged_ticket_changes} WHERE ticket_id IS NOT NULL AND NOT _deleted)
    WINDOW history AS (PARTITION BY ticket_id ORDER BY _synced_at, change_id)
)
GROUP BY ticket_id
