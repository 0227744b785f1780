SELECT ticket_id, ticket_date FROM ${clean_tickets} WHERE ticket_date > DATE '2026-01-01'
