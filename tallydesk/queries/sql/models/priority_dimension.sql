SELECT DISTINCT
    priority_level AS sort_key,
    priority_label AS raw_label,
    coalesce(MAP {'Unassiged': 'Unassigned', 'Mid': 'Medium'}[priority_label], priority_label) AS display_label,
    ['P4', 'P3', 'P2', 'P1'][priority_level + 1] AS p_code,
    ['Unassigned', 'Low', 'Medium', 'High'][priority_level + 1] AS business_tier
FROM ${clean_tickets}
