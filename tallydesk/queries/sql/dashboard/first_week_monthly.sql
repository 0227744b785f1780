SELECT month_start, 100 * sum(resolved_within_7_days) / sum(total_resolved) AS first_week_pct
FROM ${first_week_resolution}
GROUP BY ALL
