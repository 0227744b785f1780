SELECT
    *,
    NOT regexp_full_match(email, '[^@[:space:]]+[.][^@[:space:]]+@example[.]com') AS bad_email,
    year_of_birth + month_of_birth + day_of_birth IS NOT NULL
        AND (year_of_birth < 1 OR try(make_date(year_of_birth, month_of_birth, day_of_birth)) IS NULL)
        AS bad_birth_date
FROM ${clean_agents}
