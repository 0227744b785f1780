WITH settings AS (
    SELECT
        *,
        coalesce(len(severity_tiers), 0) = 0 AS any_tier,
        coalesce(len(request_categories), 0) = 0 AS any_category
    FROM dashboard_filters
), mix AS (
    SELECT filter_id, sum(ticket_count) AS ticket_count
    FROM settings
    JOIN ${ticket_mix}
        ON (any_tier OR list_contains(severity_tiers, severity_tier))
        AND CASE status WHEN 'open' THEN NOT is_resolved WHEN 'resolved' THEN is_resolved ELSE true END
    GROUP BY filter_id
), sla AS (
    SELECT filter_id, sum(resolved_ticket_count) AS resolved, 100 * sum(tickets_within_sla) / resolved AS sla_pct
    FROM settings
    JOIN ${sla_compliance}
        ON (any_tier OR list_contains(severity_tiers, severity_tier))
        AND (any_category OR list_contains(request_categories, request_category))
        AND (date_from IS NULL OR month_start >= date_from)
        AND (date_to IS NULL OR month_start <= date_to)
    GROUP BY filter_id
), first_week AS (
    SELECT filter_id, 100 * sum(resolved_within_7_days) / sum(total_resolved) AS first_week_pct
    FROM settings
    JOIN ${first_week_resolution}
        ON (any_tier OR list_contains(severity_tiers, severity_tier))
        AND (any_category OR list_contains(request_categories, request_category))
        AND (date_from IS NULL OR month_start >= date_from)
        AND (date_to IS NULL OR month_start <= date_to)
    GROUP BY filter_id
), csat AS (
    SELECT filter_id, sum(csat_points_sum) / sum(responses) AS avg_csat
    FROM settings
    JOIN ${csat_by_category} ON any_category OR list_contains(request_categories, request_category)
    GROUP BY filter_id
)
SELECT
    filter_id,
    CAST(coalesce(ticket_count, 0) AS BIGINT) AS ticket_count,
    CAST(coalesce(resolved, 0) AS BIGINT) AS resolved_ticket_count,
    sla_pct,
    first_week_pct,
    avg_csat
FROM settings
LEFT JOIN mix USING (filter_id)
LEFT JOIN sla USING (filter_id)
LEFT JOIN first_week USING (filter_id)
LEFT JOIN csat USING (filter_id)
