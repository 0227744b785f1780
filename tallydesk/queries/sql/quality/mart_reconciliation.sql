SELECT *, mart_total - staged_total AS difference, mart_total = staged_total AS balanced
FROM (
    SELECT
        model,
        control_total AS mart_total,
        CASE model
            WHEN 'ticket_mix' THEN (SELECT count(*) FROM tickets)
            WHEN 'csat_by_category' THEN (SELECT count(satisfaction_rate) FROM ${clean_tickets})
            ELSE (SELECT count(resolution_days) FROM ${clean_tickets})
        END AS staged_total
    FROM ${full_build}
    WHERE control_total IS NOT NULL
)
