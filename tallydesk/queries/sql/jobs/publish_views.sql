SELECT
    view_name,
    name AS column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (
    SELECT 'clean_tickets' AS view_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM ${clean_tickets}
    ) ON * INTO NAME name VALUE counts)
    UNION ALL
    SELECT 'clean_agents', *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM ${clean_agents}
    ) ON * INTO NAME name VALUE counts)
    UNION ALL
    SELECT 'week_calendar', *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM ${week_calendar}
    ) ON * INTO NAME name VALUE counts)
)
