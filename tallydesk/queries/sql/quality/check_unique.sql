SELECT ticket_id, count(ticket_id) AS n_records FROM ${clean_tickets} GROUP BY ALL HAVING n_records > 1
