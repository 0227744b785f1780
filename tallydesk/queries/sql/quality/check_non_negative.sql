SELECT ticket_id, resolution_days FROM ${clean_tickets} WHERE resolution_days < 0
