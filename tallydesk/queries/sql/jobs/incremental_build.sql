WITH current_tickets AS ${sync_tickets}
SELECT * FROM (WITH tickets AS (FROM current_tickets) FROM ${sla_compliance})
