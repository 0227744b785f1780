SELECT
    export_id,
    sheet,
    CAST(line_number AS INTEGER) AS line_number,
    line,
    CASE
        WHEN cells IS NULL THEN 'stray or unclosed quote'
        WHEN len(cells) < if(sheet = 'tickets', 10, 5) THEN 'too few cells'
        WHEN len(cells) > if(sheet = 'tickets', 10, 5) THEN 'too many cells'
        WHEN NOT fits_bigint[if(sheet = 'tickets', 2, 1)] THEN 'bad number in agent_id'
        WHEN sheet = 'agents' AND NOT fits_int[3] THEN 'bad number in year_of_birth'
        WHEN sheet = 'agents' AND NOT fits_int[4] THEN 'bad number in month_of_birth'
        WHEN sheet = 'agents' THEN 'bad number in day_of_birth'
        WHEN NOT fits_bigint[3] THEN 'bad number in employee_id'
        WHEN NOT fits_int[9] THEN 'bad number in satisfaction_rate'
        ELSE 'bad number in resolution_time_days_'
    END AS reason
FROM ${export_cells}
WHERE sheet IN ('tickets', 'agents') AND NOT lands
