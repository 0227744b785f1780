SELECT
    * EXCLUDE (bad_priority, bad_severity),
    concat_ws(
        ',',
        if(ticket_id IS NULL, 'null_id', NULL),
        if(ticket_date > DATE '2026-01-01', 'future_date', NULL),
        if(satisfaction_rate NOT BETWEEN 1 AND 5, 'bad_rating', NULL),
        if(resolution_days < 0, 'negative_days', NULL),
        if(bad_priority, 'bad_priority', NULL),
        if(bad_severity, 'bad_severity', NULL)
    ) AS failed_checks
FROM ${ticket_label_faults}
