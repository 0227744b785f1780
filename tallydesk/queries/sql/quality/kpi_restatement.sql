SELECT
    month_start, issue_type, request_category, severity, severity_sort,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change_kind,
    max(if(is_new, 0, resolved_ticket_count)) AS old_resolved,
    max(if(is_new, resolved_ticket_count, 0)) AS new_resolved,
    max(if(is_new, 0, tickets_within_sla)) AS old_within_sla,
    max(if(is_new, tickets_within_sla, 0)) AS new_within_sla
FROM (SELECT *, false AS is_new FROM ${sla_compliance} UNION ALL SELECT *, true FROM ${incremental_build})
GROUP BY ALL
HAVING old_resolved != new_resolved OR old_within_sla != new_within_sla
