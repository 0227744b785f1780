SELECT * FROM tickets ANTI JOIN ticket_syncs USING (id_ticket)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, _deleted)
FROM ticket_syncs
WHERE id_ticket IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_ticket ORDER BY _synced_at DESC, change_id DESC) = 1 AND NOT _deleted
