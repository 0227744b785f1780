SELECT DISTINCT
    severity_level AS sort_key,
    severity_label AS raw_label,
    coalesce(MAP {'Unclasified': 'Unclassified', 'Mayor': 'Major'}[severity_label], severity_label) AS display_label,
    ['Unknown', 'Low', 'Medium', 'High', 'Critical'][severity_level + 1] AS business_tier
FROM ${clean_tickets}
