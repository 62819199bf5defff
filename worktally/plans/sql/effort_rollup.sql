SELECT
    CASE
        WHEN grouping(SOLUCION) = 0 THEN if(grouping(MES) = 0, 'project_month', 'project')
        ELSE if(grouping(MES) = 0, 'month', 'portfolio')
    END AS grain,
    SOLUCION, MES, count(DISTINCT CLAVE) AS task_count,
    coalesce(sum(HBS_ESTIMADAS_PRORR), 0) AS estimated_hours,
    coalesce(sum(HBS_RESTANTES_PRORR), 0) AS remaining_hours,
    coalesce(sum(HBS_RESTANTES_PRORR) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA'), 0) AS blocked_hours
FROM effort_slices
GROUP BY CUBE (SOLUCION, MES)
