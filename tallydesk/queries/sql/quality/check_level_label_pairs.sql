SELECT ticket_id, 'priority' AS field, priority_level AS level, priority_label AS label
FROM ${ticket_label_faults}
WHERE bad_priority
UNION ALL
SELECT ticket_id, 'severity', severity_level, severity_label
FROM ${ticket_label_faults}
WHERE bad_severity
