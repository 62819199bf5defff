SELECT SOLUCION, project_id, project_name, count(CLAVE) AS issue_count,
    count(*) FILTER (ESTADO_AGRUPADO = 'BACKLOG') AS backlog_issues,
    count(*) FILTER (ESTADO_AGRUPADO = 'EN_CURSO') AS active_issues,
    count(*) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA') AS blocked_issues,
    count(*) FILTER (ESTADO_AGRUPADO = 'CERRADA') AS closed_issues,
    count(DISTINCT CENTRO) AS site_count,
    coalesce(sum(estimated_seconds), 0) / 3600 AS estimated_hours,
    coalesce(sum(remaining_seconds) FILTER (ESTADO_AGRUPADO <> 'CERRADA'), 0) / 3600 AS open_hours
FROM projects_in_category LEFT JOIN exported_issues USING (SOLUCION)
GROUP BY ALL
