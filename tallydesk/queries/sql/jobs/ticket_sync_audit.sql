WITH fates AS (
    SELECT id_ticket, last(_deleted ORDER BY _synced_at, change_id) AS ends_deleted
    FROM ticket_syncs
    WHERE id_ticket IS NOT NULL
    GROUP BY id_ticket
)
SELECT
    (SELECT count(*) FROM fates ANTI JOIN tickets USING (id_ticket) WHERE NOT ends_deleted) AS rows_inserted,
    count(*) FILTER (NOT ends_deleted) AS rows_replaced,
    count(*) FILTER (ends_deleted) AS rows_deleted
FROM tickets
JOIN fates USING (id_ticket)
