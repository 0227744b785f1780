SELECT
    export_id,
    sheet,
    exported_at,
    line_number,
    line,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS cells,
    [cell IS NULL OR regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        FOR cell IN cells] AS fits_bigint,
    [cell IS NULL OR regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL
        FOR cell IN cells] AS fits_int,
    coalesce(CASE sheet
        WHEN 'tickets' THEN len(cells) = 10 AND fits_bigint[2] AND fits_bigint[3] AND fits_int[9] AND fits_int[10]
        WHEN 'agents' THEN len(cells) = 5 AND fits_bigint[1] AND fits_int[3] AND fits_int[4] AND fits_int[5]
    END, false) AS lands
FROM (
    SELECT export_id, sheet, exported_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM sheet_exports)
)
WHERE line_number > 1 AND line != ''
