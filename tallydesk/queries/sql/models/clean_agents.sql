SELECT
    agent_id,
    pieces[1] AS first_name,
    pieces[2] AS last_name,
    pieces[1] || ' ' || pieces[2] AS full_name,
    email,
    if(year_of_birth BETWEEN -9999 AND 9999, year_of_birth, NULL) AS year_of_birth,
    if(month_of_birth BETWEEN -99 AND 99, month_of_birth, NULL) AS month_of_birth,
    if(day_of_birth BETWEEN -99 AND 99, day_of_birth, NULL) AS day_of_birth,
    _synced_at AS source_load_timestamp
FROM (
    SELECT
        *,
        string_split(array_to_string([
            if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
            FOR run IN regexp_extract_all(string_split(email, '@')[1] || '.', '[\pL\pN]+|[^\pL\pN]+')
        ], ''), '.') AS pieces
    FROM agents
)
