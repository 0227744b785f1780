SELECT t.*, d.display_label AS severity, d.business_tier AS severity_tier, d.sort_key AS severity_sort
FROM ${ticket_periods} AS t
LEFT JOIN ${severity_dimension} AS d ON d.sort_key = t.severity_level
