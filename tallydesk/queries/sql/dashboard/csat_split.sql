SELECT
    request_category,
    responses,
    100 * promoters / responses AS promoter_pct,
    100 * detractors / responses AS detractor_pct
FROM ${csat_by_category}
