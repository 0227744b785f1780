"""Statistical models fitted on the ticket history."""
