SELECT CAST(monday AS DATE) AS week_start, CAST(date_trunc('month', monday) AS DATE) AS month_start
FROM (
    SELECT unnest(generate_series(min(opening_week), max(closure_week), INTERVAL 7 DAY)) AS monday
    FROM ${ticket_periods}
)
