WITH days AS (SELECT DATE '2024-01-13' + n::INTEGER AS report_day FROM range(29) counted(n))
SELECT report_day, SOLUCION, ESTADO_AGRUPADO, count(*) AS issue_count,
    coalesce(sum(remaining_seconds), 0) / 3600 AS remaining_hours
FROM days JOIN issue_versions
    ON coalesce(changed_at::DATE <= report_day, true) AND coalesce(replaced_at::DATE > report_day, true)
WHERE NOT is_deleted AND SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
GROUP BY ALL
