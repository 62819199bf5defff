SELECT RESPONSABLE_SERVICIO, date_trunc('week', work_day)::DATE AS week_start, count(DISTINCT CLAVE) AS task_count,
    count(DISTINCT SOLUCION) AS project_count, coalesce(sum(remaining), 0) AS remaining_hours
FROM task_days
WHERE ESTADO_AGRUPADO <> 'CERRADA'
GROUP BY ALL
