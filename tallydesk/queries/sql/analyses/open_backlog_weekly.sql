SELECT
    week_start,
    request_category,
    count(*) FILTER (opening_week = week_start) AS opened,
    count(*) FILTER (closure_week = week_start) AS closed,
    count(*) FILTER (opening_week <= week_start AND coalesce(closure_week > week_start, true)) AS backlog
FROM (
    SELECT
        request_category,
        opening_week,
        closure_week,
        unnest((SELECT list(week_start) FROM ${week_calendar})) AS week_start
    FROM ${ticket_periods}
    WHERE ticket_date IS NOT NULL AND coalesce(resolution_days >= 0, true)
)
GROUP BY ALL
