SELECT dst AS CLAVE, count(*) FILTER (hops = 1) AS direct_issues, count(*) AS waiting_issues,
    count(DISTINCT SOLUCION) AS waiting_projects, coalesce(sum(remaining_seconds), 0) / 3600 AS waiting_hours,
    max(hops) AS max_hops
FROM open_paths JOIN exported_issues i ON i.CLAVE = src
WHERE src <> dst
GROUP BY dst
