SELECT * FROM ${clean_tickets} WHERE ticket_id IS NULL
