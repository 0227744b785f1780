SELECT month_start, 100 * sum(tickets_within_sla) / sum(resolved_ticket_count) AS sla_pct
FROM ${sla_compliance}
GROUP BY ALL
ORDER BY month_start NULLS LAST
