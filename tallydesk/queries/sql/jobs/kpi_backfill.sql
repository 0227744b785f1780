WITH days AS (SELECT DISTINCT CAST(_synced_at AS DATE) AS day FROM ticket_syncs),
last_changes AS (
    FROM days JOIN ticket_syncs ON CAST(_synced_at AS DATE) <= day
    WHERE id_ticket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, id_ticket ORDER BY _synced_at DESC, change_id DESC) = 1
),
states AS (
    SELECT * FROM (FROM days, tickets) ANTI JOIN last_changes USING (day, id_ticket)
    UNION ALL BY NAME
    SELECT * FROM last_changes WHERE NOT _deleted
)
-- The day passes through staging in place of the load time.
SELECT
    source_load_timestamp AS as_of_date,
    CAST(date_trunc('month', ticket_date) AS DATE) AS month_start,
    request_category,
    count(*) AS ticket_count,
    count(resolution_days) AS resolved,
    count(*) FILTER (resolution_days <= 3) AS within_sla,
    count(*) FILTER (resolution_days <= 7) AS within_7_days,
    count(satisfaction_rate) AS responses,
    CAST(coalesce(sum(satisfaction_rate), 0) AS BIGINT) AS csat_points_sum
FROM (WITH tickets AS (SELECT * REPLACE (day AS _synced_at) FROM states) FROM ${clean_tickets})
GROUP BY ALL
