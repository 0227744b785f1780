SELECT
    *,
    CASE WHEN priority_level IS NULL THEN priority_label NOT IN ('Unassiged', 'Low', 'Mid', 'High')
        ELSE priority_label IS DISTINCT FROM ['Unassiged', 'Low', 'Mid', 'High'][priority_level + 1]
    END AS bad_priority,
    CASE WHEN severity_level IS NULL THEN severity_label NOT IN ('Unclasified', 'Minor', 'Normal', 'Mayor', 'Urgent')
        ELSE severity_label IS DISTINCT FROM ['Unclasified', 'Minor', 'Normal', 'Mayor', 'Urgent'][severity_level + 1]
    END AS bad_severity
FROM ${clean_tickets}
