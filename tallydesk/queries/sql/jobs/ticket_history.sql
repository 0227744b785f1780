WITH changes AS (
    SELECT *, {'at': _synced_at, 'change_id': change_id, 'deleted': _deleted} AS position
    FROM (SELECT DISTINCT * FROM ticket_syncs WHERE id_ticket IS NOT NULL)
),
versions AS (
    SELECT *, (SELECT min(position) FROM changes WHERE changes.id_ticket = tickets.id_ticket) AS next FROM tickets
    UNION ALL BY NAME
    SELECT *, lead(position) OVER (PARTITION BY id_ticket ORDER BY position) AS next FROM changes QUALIFY NOT _deleted
),
-- The period passes through staging in place of the load time.
periods AS (
    SELECT * REPLACE ({
        'change_id': change_id,
        'valid_from': _synced_at,
        'valid_to': if(next IS NULL, NULL, greatest(next['at'], _synced_at)),
        'ended_by': if(next IS NULL, NULL, if(next['deleted'], 'deletion', 'edit'))
    } AS _synced_at)
    FROM versions
)
SELECT * EXCLUDE (source_load_timestamp), unnest(source_load_timestamp)
FROM (WITH tickets AS (FROM periods) FROM ${clean_tickets})
